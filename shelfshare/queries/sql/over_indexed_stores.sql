SELECT store_number, dbkey, brand, geography, pog, sales_share, space_share, brand_index
FROM shelf_fact WHERE brand_index >= 120
