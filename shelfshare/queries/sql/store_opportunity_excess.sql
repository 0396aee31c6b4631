WITH cohort_wasted_space AS (SELECT * FROM excess_wasted_space)
SELECT * FROM ({{store_opportunity}})
