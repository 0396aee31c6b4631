WITH kept AS (
    SELECT workbook, store_number, max(geography) AS geography, max(price_zone) AS price_zone
    FROM usable_sheet_rows JOIN workbook_make_up USING (workbook)
    WHERE store_lists = 1
    GROUP BY workbook, store_number, brand_sheets
    HAVING count(*) = brand_sheets + 1 AND count(DISTINCT sheet) = brand_sheets + 1
)
SELECT workbook, store_number, brand, kept.geography, kept.price_zone, sum(dollar_sales) AS dollar_sales
FROM kept JOIN usable_sheet_rows USING (workbook, store_number) JOIN classify_sheets USING (workbook, sheet)
WHERE brand IS NOT NULL GROUP BY ALL
