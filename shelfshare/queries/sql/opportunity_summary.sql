SELECT state, price_zone, c.recommended_brand, count(*) AS units, count(DISTINCT store_number) AS stores,
       sum(c.space_allocation) AS cohort_allocation, sum(c.dollar_opportunity) AS cohort_opportunity,
       sum(e.space_allocation) AS excess_allocation, sum(e.dollar_opportunity) AS excess_opportunity
FROM store_opportunity c JOIN store_opportunity_excess e USING (store_number, dbkey)
JOIN unit_labels USING (store_number, dbkey) GROUP BY ALL
