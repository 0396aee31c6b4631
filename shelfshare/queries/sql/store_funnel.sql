SELECT store_number,
       CASE WHEN NOT EXISTS (FROM store_sales t WHERE t.store_number = s.store_number) THEN 'no_sales'
            WHEN NOT EXISTS (FROM store_sales_share t WHERE t.store_number = s.store_number) THEN 'sales_rejected'
            WHEN NOT EXISTS (FROM store_list_clean t WHERE t.store_number = s.store_number) THEN 'no_planogram'
            WHEN NOT EXISTS (FROM shelf_fact t WHERE t.store_number = s.store_number) THEN 'no_space'
            WHEN NOT EXISTS (FROM store_cohorts t WHERE t.store_number = s.store_number) THEN 'no_priority_index'
            ELSE 'recommended'
       END AS outcome,
       (SELECT count(*) FROM store_list_clean t WHERE t.store_number = s.store_number) AS listed_units,
       (SELECT count(*) FROM store_cohorts t WHERE t.store_number = s.store_number) AS recommended_units
FROM (SELECT store_number FROM store_sales UNION SELECT store_number FROM store_planograms) s
WHERE store_number IS NOT NULL
