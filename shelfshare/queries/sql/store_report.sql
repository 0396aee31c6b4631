SELECT store_number, dbkey, brand, u.geography, u.pog,
       coalesce(dollars_per_inch, 0) AS dollars_per_inch, coalesce(excess_share, 0) AS excess_share, wasted_space,
       recommended_brand, space_allocation, dollar_opportunity
FROM store_opportunity JOIN unit_labels u USING (store_number, dbkey)
CROSS JOIN (SELECT DISTINCT brand FROM shelf_fact)
LEFT JOIN shelf_fact USING (store_number, dbkey, brand)
LEFT JOIN donor_excess_share USING (store_number, dbkey, brand)
LEFT JOIN cohort_wasted_space USING (store_number, dbkey, brand)
