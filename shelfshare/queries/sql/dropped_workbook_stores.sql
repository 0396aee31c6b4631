WITH lost AS (
    SELECT workbook, store_number FROM read_sheet_columns WHERE store_number IS NOT NULL
    EXCEPT SELECT workbook, store_number FROM merge_brand_sheets
)
SELECT workbook, store_number,
       CASE WHEN store_lists <> 1 OR brand_sheets = 0 THEN 'bad_workbook'
            WHEN count(sheet) > count(DISTINCT sheet) THEN 'conflict'
            WHEN count(*) FILTER (sheet_role = 'store_list') = 0 THEN 'not_listed'
            ELSE 'missing_brand'
       END AS reason,
       brand_sheets - count(DISTINCT sheet) FILTER (sheet_role = 'brand') AS missing_sheets
FROM lost JOIN workbook_make_up USING (workbook) LEFT JOIN usable_sheet_rows USING (workbook, store_number)
GROUP BY workbook, store_number, store_lists, brand_sheets
