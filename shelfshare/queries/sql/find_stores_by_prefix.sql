SELECT DISTINCT store_number, geography FROM store_sales
WHERE store_number IS NOT NULL AND left(geography, 1) IN ('K', 'k')
ORDER BY geography, store_number LIMIT 10
