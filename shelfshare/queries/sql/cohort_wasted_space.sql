SELECT store_number, dbkey, brand, cohort, coalesce(space, 0) AS wasted_space
FROM store_cohorts
JOIN (SELECT DISTINCT cohort, brand FROM donor_excess_share WHERE is_donor) USING (cohort)
LEFT JOIN shelf_fact USING (store_number, dbkey, brand)
