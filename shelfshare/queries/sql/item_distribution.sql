SELECT upc, count(DISTINCT dbkey) AS planograms, count(DISTINCT store_number) AS stores
FROM (SELECT DISTINCT upc, dbkey FROM shelf_positions WHERE upc IS NOT NULL) LEFT JOIN store_list_clean USING (dbkey)
GROUP BY upc
