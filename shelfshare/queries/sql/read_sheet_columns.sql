WITH texts AS (
    SELECT workbook, sheet, r.row_no, sheet_role,
           nullif(trim(r.cells[list_position(h.cells, 'Store Number')], ' '), '') AS store,
           nullif(trim(r.cells[list_position(h.cells, 'Geography')], ' '), '') AS geography,
           nullif(trim(r.cells[list_position(h.cells, 'Price Zone')], ' '), '') AS price_zone,
           nullif(trim(r.cells[list_position(h.cells, 'Product')], ' '), '') AS product,
           nullif(trim(r.cells[list_position(h.cells, 'Dollar Sales')], ' '), '') AS amount
    FROM classify_sheets JOIN workbook_rows h USING (workbook, sheet) JOIN workbook_rows r USING (workbook, sheet)
    WHERE sheet_role <> 'skip' AND h.row_no = if(sheet_role = 'long', 0, 8) AND r.row_no > h.row_no
)
SELECT workbook, sheet, row_no, sheet_role,
       CASE WHEN regexp_full_match(store, '[0-9]{1,18}') THEN store::BIGINT END AS store_number,
       geography, price_zone, product,
       CASE WHEN regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') THEN amount::DOUBLE END AS dollar_sales
FROM texts
