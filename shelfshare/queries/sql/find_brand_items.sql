SELECT upc AS item_code, brand AS brand_name, width AS width_text
FROM item_master WHERE lower(strip_accents(brand)) = 'deluvo'
