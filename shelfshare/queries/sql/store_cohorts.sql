SELECT store_number, dbkey, if(brand_index >= 120, 'priority', 'other') AS cohort, brand_index AS priority_index
FROM shelf_fact WHERE brand = 'ZORVI' AND brand_index IS NOT NULL
