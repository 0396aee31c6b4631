-- The priced move of every unit in "scenarios": fact rows with a scenario, its priority brand and its margin.
WITH in_cohort AS (
    SELECT *, max(brand_index) FILTER (brand = priority) OVER unit AS priority_index,
           if(priority_index >= 100 + margin, 'priority', 'other') AS cohort,
           first(brand) OVER (unit ORDER BY coalesce(brand_index, 0) DESC, brand) AS leader
    FROM scenarios WINDOW unit AS (PARTITION BY scenario, store_number, dbkey)
    QUALIFY priority_index IS NOT NULL
), donors AS (
    SELECT scenario, cohort,
           coalesce(list(DISTINCT brand) FILTER (brand_index <= 100 - margin AND brand NOT IN (priority, 'QUEMBERS')),
                    []) AS donors
    FROM in_cohort GROUP BY ALL
), moves AS (
    SELECT scenario, store_number, dbkey, pog, cohort, len(donors) AS donor_brands,
           if(cohort = 'priority', priority, leader) AS recommended_brand,
           coalesce(max(dollars_per_inch) FILTER (brand = if(cohort = 'priority', priority, leader)), 0) AS rate,
           coalesce(sum(space) FILTER (list_contains(donors, brand)), 0) AS space_allocation
    FROM in_cohort JOIN donors USING (scenario, cohort) GROUP BY ALL
)
SELECT *, round_even(rate * space_allocation * 100, 0) / 100 AS dollar_opportunity FROM moves
