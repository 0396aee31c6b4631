WITH filled AS (
    SELECT store_number, dbkey, brand, coalesce(sales_share, 0) AS sales_share
    FROM unit_labels CROSS JOIN (SELECT DISTINCT brand FROM shelf_fact WHERE dollar_sales IS NOT NULL)
    LEFT JOIN shelf_fact USING (store_number, dbkey, brand)
)
SELECT filled.*, if(high = low, 0, (sales_share - low) / (high - low)) AS scaled_share
FROM filled JOIN (SELECT brand, min(sales_share) AS low, max(sales_share) AS high FROM filled GROUP BY brand) USING (brand)
