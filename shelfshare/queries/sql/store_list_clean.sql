SELECT store_number, dbkey, desc9 AS state, pog_name AS pog
FROM store_planograms
WHERE store_number IS NOT NULL AND dbkey IS NOT NULL AND desc9 IS NOT NULL AND pog_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store_number, dbkey ORDER BY pog_name, desc9) = 1
