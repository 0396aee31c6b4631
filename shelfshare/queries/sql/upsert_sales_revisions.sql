SELECT store_number, geography, price_zone, product, dollar_sales, revision_id
FROM latest_revisions WHERE dollar_sales IS NOT NULL
UNION ALL
SELECT store_number, geography, price_zone, product, CASE WHEN isfinite(dollar_sales) THEN dollar_sales END, NULL
FROM store_sales ANTI JOIN latest_revisions USING (store_number, product)
