WITH needs (sheet_role, expected_row, headings) AS (VALUES
    ('long', 0, ['Store Number', 'Geography', 'Price Zone', 'Product', 'Dollar Sales']),
    ('store_list', 8, ['Store Number', 'Geography', 'Price Zone']),
    ('brand', 8, ['Store Number', 'Dollar Sales'])
), looked_at AS (
    SELECT workbook, sheet, sheet_role, expected_row, unnest(headings) AS heading,
           coalesce(any_value(cells) FILTER (WHERE row_no = expected_row), []) AS header,
           min(row_no) FILTER (WHERE list_has_all(cells, headings)) AS found_row
    FROM workbook_rows JOIN classify_sheets USING (workbook, sheet) JOIN needs USING (sheet_role)
    GROUP BY workbook, sheet, sheet_role, expected_row, headings
)
SELECT workbook, sheet, sheet_role, heading,
       (SELECT cell FROM (SELECT cell, levenshtein(lower(trim(cell, ' ')), lower(heading)) AS slips
                          FROM unnest(header) AS cells(cell))
        WHERE slips <= 2 ORDER BY slips, cell LIMIT 1) AS similar_cell,
       expected_row, found_row
FROM looked_at WHERE NOT list_contains(header, heading)
