SELECT store_number, dbkey, brand, o.brand_index AS old_index, n.brand_index AS new_index,
       CASE WHEN old_index IS NULL THEN 'none' WHEN old_index >= 120 THEN 'over'
            WHEN old_index <= 80 THEN 'under' ELSE 'even' END AS old_band,
       CASE WHEN new_index IS NULL THEN 'none' WHEN new_index >= 120 THEN 'over'
            WHEN new_index <= 80 THEN 'under' ELSE 'even' END AS new_band
FROM shelf_fact o FULL JOIN refresh_shelf_fact n USING (store_number, dbkey, brand)
WHERE old_band <> new_band
