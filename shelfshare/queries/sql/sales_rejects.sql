WITH checked AS (
    SELECT *, CASE WHEN store_number IS NULL OR geography IS NULL OR price_zone IS NULL OR product IS NULL
                        OR dollar_sales IS NULL THEN 'missing_value'
                   WHEN replace(coalesce(string_split(product, ' - ')[2], ''), ' ', '') = '' THEN 'no_brand'
              END AS row_reason,
           count(*) AS copies
    FROM (SELECT * REPLACE (CASE WHEN isfinite(dollar_sales) THEN dollar_sales END AS dollar_sales) FROM store_sales)
    GROUP BY ALL
), stores AS (
    SELECT store_number,
           CASE WHEN count(*) > count(DISTINCT product) THEN 'repeated_product'
                WHEN count(DISTINCT geography) > 1 OR count(DISTINCT price_zone) > 1 THEN 'store_mismatch'
           END AS store_reason
    FROM checked WHERE row_reason IS NULL GROUP BY store_number
)
SELECT store_number, geography, price_zone, product, dollar_sales, coalesce(row_reason, store_reason) AS reason, copies
FROM checked LEFT JOIN stores USING (store_number)
WHERE reason IS NOT NULL
