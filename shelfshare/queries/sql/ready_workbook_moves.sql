-- Each workbook's moves on ready-made space, counted both ways, with the average worth of their group.
WITH scenarios AS (SELECT *, workbook AS scenario, 'ZORVI' AS priority, 20 AS margin FROM ready_workbook_fact),
by_cohort AS (SELECT scenario AS workbook, * FROM ({{scenario_moves}})),
shelves AS (SELECT *, sum(space ORDER BY brand) OVER (PARTITION BY workbook, store_number, dbkey) AS shelf FROM scenarios),
surplus AS (
    SELECT workbook, store_number, dbkey, sum(shelf * (space_share - sales_share) ORDER BY brand) AS inches
    FROM shelves WHERE brand_index <= 80 AND brand NOT IN ('ZORVI', 'QUEMBERS') GROUP BY ALL
), both_ways AS (
    SELECT workbook, unnest(['cohort', 'excess']) AS counting, store_number, dbkey, pog, cohort, recommended_brand,
           rate, unnest([space_allocation, coalesce(inches, 0)]) AS space_allocation
    FROM by_cohort LEFT JOIN surplus USING (workbook, store_number, dbkey)
)
SELECT *, round_even(rate * space_allocation * 100, 0) / 100 AS dollar_opportunity,
       avg(space_allocation) OVER alike * avg(rate) OVER alike AS pog_opportunity
FROM both_ways WINDOW alike AS (PARTITION BY workbook, counting, pog, recommended_brand)
