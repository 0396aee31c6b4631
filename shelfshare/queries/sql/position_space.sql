SELECT dbkey, shelf_no, slot_no, upc, facings, brand, width, facings * width AS linear_space
FROM (SELECT DISTINCT * FROM shelf_positions) JOIN parse_item_widths USING (upc)
