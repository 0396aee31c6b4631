WITH scenarios AS (SELECT *, workbook AS scenario, 'ZORVI' AS priority, 20 AS margin FROM extraction_job)
SELECT scenario AS workbook, * EXCLUDE (scenario, donor_brands) FROM ({{scenario_moves}})
