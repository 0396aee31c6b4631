WITH needed (sheet_role, heading) AS (
    SELECT 'long', unnest(['Store Number', 'Geography', 'Price Zone', 'Product', 'Dollar Sales'])
    UNION ALL SELECT 'store_list', unnest(['Store Number', 'Geography', 'Price Zone'])
    UNION ALL SELECT 'brand', unnest(['Store Number', 'Dollar Sales'])
)
SELECT workbook, 'missing_heading' AS reason, sheet, heading
FROM classify_sheets s JOIN needed USING (sheet_role)
WHERE NOT EXISTS (FROM workbook_rows r WHERE r.workbook = s.workbook AND r.sheet = s.sheet
                  AND r.row_no = if(sheet_role = 'long', 0, 8) AND list_contains(r.cells, heading))
UNION ALL
SELECT workbook, CASE store_lists WHEN 0 THEN 'no_store_list' WHEN 1 THEN 'no_brand_sheet' ELSE 'several_store_lists' END,
       NULL, NULL
FROM workbook_make_up WHERE store_lists <> 1 OR brand_sheets = 0
