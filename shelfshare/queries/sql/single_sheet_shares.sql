WITH named AS (
    SELECT DISTINCT workbook, store_number, geography, price_zone, product, dollar_sales,
           string_split(product, ' - ')[2] AS name
    FROM read_sheet_columns WHERE sheet_role = 'long'
), usable AS (
    SELECT *,
           CASE upper(replace(name, ' ', ''))
               WHEN '' THEN NULL WHEN 'QUEMBER' THEN 'QUEMBERS' WHEN 'PVL' THEN 'PRIVATELABEL'
               ELSE upper(replace(name, ' ', ''))
           END AS brand
    FROM named
    WHERE store_number IS NOT NULL AND geography IS NOT NULL AND price_zone IS NOT NULL
      AND isfinite(dollar_sales) AND brand IS NOT NULL
), consistent AS (
    SELECT workbook, store_number FROM usable GROUP BY workbook, store_number
    HAVING count(*) = count(DISTINCT product) AND count(DISTINCT geography) = 1 AND count(DISTINCT price_zone) = 1
)
SELECT *, dollar_sales / nullif(sum(dollar_sales) OVER (PARTITION BY workbook, store_number), 0) AS sales_share
FROM (SELECT workbook, store_number, brand, geography, price_zone, sum(dollar_sales) AS dollar_sales
      FROM usable JOIN consistent USING (workbook, store_number) GROUP BY ALL)
