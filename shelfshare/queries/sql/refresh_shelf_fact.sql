WITH store_sales_share AS (SELECT * FROM revised_sales_share)
SELECT *, store_number IN (SELECT store_number FROM latest_revisions) AS refreshed FROM ({{shelf_fact}})
