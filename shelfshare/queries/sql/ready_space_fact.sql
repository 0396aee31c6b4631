WITH brand_space_share AS (SELECT * FROM ready_space_long)
SELECT * FROM ({{shelf_fact}})
