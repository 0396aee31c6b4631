WITH planogram_space_job AS (SELECT * FROM ready_space_long)
SELECT * FROM ({{extraction_job}})
