WITH store_sales AS (SELECT * FROM upsert_sales_revisions)
SELECT * FROM ({{store_sales_share}})
