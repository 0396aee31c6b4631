SELECT brand, (row_number() OVER (ORDER BY brand))::INT AS brand_rank, (count(*) OVER ())::INT AS brand_count,
       coalesce(sum(brand_index) FILTER (cohort IS NOT NULL), 0)
           / (SELECT nullif(count(*), 0) FROM store_cohorts) AS mean_index
FROM shelf_fact LEFT JOIN store_cohorts USING (store_number, dbkey) GROUP BY brand
