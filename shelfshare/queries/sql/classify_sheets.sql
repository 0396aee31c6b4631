WITH sheets AS (
    SELECT workbook, sheet, count(*) AS row_count,
           CASE WHEN count(*) OVER (PARTITION BY workbook) = 1 THEN 'long'
                WHEN upper(sheet) LIKE '%INDEX%' OR trim(sheet, ' ') = '' THEN 'skip'
                WHEN upper(sheet) LIKE '%TOTAL%' THEN 'store_list'
                ELSE 'brand'
           END AS sheet_role
    FROM workbook_rows GROUP BY workbook, sheet
)
SELECT workbook, sheet, sheet_role,
       CASE upper(replace(name, ' ', ''))
           WHEN '' THEN NULL WHEN 'QUEMBER' THEN 'QUEMBERS' WHEN 'PVL' THEN 'PRIVATELABEL'
           ELSE upper(replace(name, ' ', ''))
       END AS brand,
       row_count
FROM (SELECT *, CASE WHEN sheet_role = 'brand' THEN sheet END AS name FROM sheets)
