SELECT upc,
       CASE WHEN NOT EXISTS (FROM parse_item_widths i WHERE i.upc = p.upc) THEN 'unknown'
            WHEN NOT EXISTS (FROM parse_item_widths i WHERE i.upc = p.upc AND brand IS NOT NULL) THEN 'no_brand'
            ELSE 'no_width'
       END AS reason,
       count(*) AS positions, count(DISTINCT dbkey) AS planograms, coalesce(sum(facings), 0)::BIGINT AS facings
FROM (SELECT DISTINCT * FROM shelf_positions) p
WHERE upc IS NOT NULL
  AND NOT EXISTS (FROM parse_item_widths i WHERE i.upc = p.upc AND brand IS NOT NULL AND width IS NOT NULL)
GROUP BY upc
