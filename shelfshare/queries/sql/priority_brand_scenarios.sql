WITH scenarios AS (
    SELECT *, priority AS scenario, 20 AS margin
    FROM shelf_fact CROSS JOIN (SELECT DISTINCT brand AS priority FROM shelf_fact)
)
SELECT scenario AS priority_brand, cohort, count(*) AS units, donor_brands,
       sum(space_allocation) AS total_allocation, sum(dollar_opportunity) AS total_opportunity
FROM ({{scenario_moves}}) GROUP BY ALL
