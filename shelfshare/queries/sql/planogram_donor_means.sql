SELECT pog, recommended_brand, brand AS donor_brand, count(*) AS units, avg(wasted_space) AS avg_wasted_space
FROM cohort_wasted_space JOIN store_opportunity USING (store_number, dbkey) GROUP BY ALL
