SELECT workbook, sheet, sheet_role, store_number, geography, price_zone, NULL::DOUBLE AS dollar_sales
FROM read_sheet_columns
WHERE sheet_role = 'store_list' AND store_number IS NOT NULL AND geography IS NOT NULL AND price_zone IS NOT NULL
UNION
SELECT workbook, sheet, sheet_role, store_number, NULL, NULL, dollar_sales
FROM read_sheet_columns
WHERE sheet_role = 'brand' AND store_number IS NOT NULL AND dollar_sales IS NOT NULL
