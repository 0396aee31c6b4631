WITH chosen AS (
    SELECT store_number, dbkey, cohort, if(cohort = 'priority', 'ZORVI', brand) AS brand
    FROM store_cohorts JOIN top_brand USING (store_number, dbkey)
), freed AS (
    SELECT store_number, dbkey, sum(wasted_space ORDER BY brand) AS inches FROM cohort_wasted_space GROUP BY ALL
)
SELECT store_number, dbkey, pog, cohort, brand AS recommended_brand,
       coalesce(dollars_per_inch, 0) AS rate, coalesce(inches, 0) AS space_allocation,
       round_even(rate * space_allocation * 100, 0) / 100 AS dollar_opportunity
FROM chosen JOIN shelf_fact USING (store_number, dbkey, brand) LEFT JOIN freed USING (store_number, dbkey)
