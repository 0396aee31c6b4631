SELECT file_path, l.page_no, l.row_no, dbkey, cells[upc_cell + 1] AS upc,
       try_cast(cells[facings_cell + 1] AS DOUBLE) AS facings, cells[description_cell + 1] AS description
FROM clean_lines l JOIN document_headers h USING (file_path) JOIN planogram_files USING (file_path)
WHERE status = 'ok' AND upc_cell IS NOT NULL AND (l.page_no <> h.page_no OR l.row_no <> h.row_no)
  AND regexp_full_match(cells[facings_cell + 1], '-?[0-9]+(\.[0-9]+)?')
