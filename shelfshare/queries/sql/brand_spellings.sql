WITH spellings AS (
    SELECT 'item_master' AS source, brand AS spelling, brand AS name FROM item_master
    UNION ALL
    SELECT 'store_sales', product, string_split(product, ' - ')[2] FROM store_sales
)
SELECT source, spelling,
       CASE upper(replace(name, ' ', ''))
           WHEN '' THEN NULL WHEN 'QUEMBER' THEN 'QUEMBERS' WHEN 'PVL' THEN 'PRIVATELABEL'
           ELSE upper(replace(name, ' ', ''))
       END AS brand,
       count(*) AS row_count
FROM spellings WHERE spelling IS NOT NULL GROUP BY ALL
