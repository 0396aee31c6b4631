SELECT workbook, count(*) FILTER (sheet_role = 'store_list') AS store_lists,
       count(*) FILTER (sheet_role = 'brand') AS brand_sheets
FROM classify_sheets WHERE sheet_role <> 'long' GROUP BY workbook
