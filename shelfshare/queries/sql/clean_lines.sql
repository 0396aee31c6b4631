SELECT * FROM printed_lines
WHERE NOT list_contains(cells, '')
QUALIFY row_number() OVER (PARTITION BY file_path, cells ORDER BY page_no, row_no) = 1
