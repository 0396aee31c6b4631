WITH pooled AS (
    SELECT dbkey, brand, count(dollar_sales) AS selling_stores,
           coalesce(sum(dollar_sales), 0) AS pooled_sales, coalesce(max(space), 0) AS space
    FROM shelf_fact GROUP BY dbkey, brand
), planograms AS (
    SELECT dbkey, sum(space) AS all_space, sum(pooled_sales) FILTER (pooled_sales > 0) AS all_sales
    FROM pooled GROUP BY dbkey
)
SELECT pooled.*, all_space * if(pooled_sales > 0, pooled_sales, 0) / all_sales AS target_space,
       target_space - space AS space_change
FROM pooled JOIN planograms USING (dbkey)
