SELECT store_number, dbkey, brand, coalesce(brand_index, 0) AS top_index
FROM shelf_fact
QUALIFY row_number() OVER (PARTITION BY store_number, dbkey ORDER BY top_index DESC, brand) = 1
