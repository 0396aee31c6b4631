WITH lost AS (
    SELECT store_number, dbkey, sum(wasted_space * dollars_per_inch ORDER BY brand) AS dollars
    FROM excess_wasted_space JOIN shelf_fact USING (store_number, dbkey, brand) GROUP BY ALL
)
SELECT store_number, dbkey, recommended_brand, space_allocation, dollar_opportunity,
       coalesce(dollars, 0) AS lost_sales, dollar_opportunity - lost_sales AS net_opportunity
FROM store_opportunity_excess LEFT JOIN lost USING (store_number, dbkey)
