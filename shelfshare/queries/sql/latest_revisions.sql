SELECT * REPLACE (CASE WHEN isfinite(dollar_sales) THEN dollar_sales END AS dollar_sales)
FROM sales_revisions WHERE store_number IS NOT NULL AND product IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store_number, product ORDER BY issued_at DESC, revision_id DESC) = 1
