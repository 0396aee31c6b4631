SELECT store_number, product, revision_id, issued_at, dollar_sales, dollar_sales IS NULL AS withdrawn, revisions
FROM latest_revisions
JOIN (SELECT store_number, product, count(DISTINCT revision_id) AS revisions FROM sales_revisions GROUP BY ALL)
USING (store_number, product)
