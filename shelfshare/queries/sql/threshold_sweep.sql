WITH scenarios AS (
    SELECT *, margin AS scenario, 'ZORVI' AS priority
    FROM shelf_fact CROSS JOIN (SELECT unnest([10, 20, 30, 40, 50]) AS margin)
)
SELECT scenario AS margin, cohort, count(*) AS units, donor_brands,
       sum(space_allocation) AS total_allocation, sum(dollar_opportunity) AS total_opportunity
FROM ({{scenario_moves}}) GROUP BY ALL
