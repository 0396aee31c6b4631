WITH ranges AS (
    SELECT brand, if(min(sales_share) = max(sales_share), 0.5, 0) AS margin,
           min(sales_share) - margin AS low, max(sales_share) + margin AS high
    FROM store_sales_share WHERE sales_share IS NOT NULL GROUP BY brand
), bins AS (
    SELECT brand, bin_no::INT AS bin_no, low + (bin_no - 1) * (high - low) / 5 AS lower_edge,
           if(bin_no = 5, high, low + bin_no * (high - low) / 5) AS upper_edge
    FROM ranges CROSS JOIN range(1, 6) AS numbers(bin_no)
)
SELECT brand, bin_no, lower_edge, upper_edge,
       count(*) FILTER (sales_share >= lower_edge AND (sales_share < upper_edge OR bin_no = 5)) AS stores
FROM bins JOIN store_sales_share USING (brand) GROUP BY ALL
