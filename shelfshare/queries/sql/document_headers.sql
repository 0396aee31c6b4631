SELECT file_path, page_no, row_no,
       list_position(cells, 'UPC#') - 1 AS upc_cell,
       list_position(cells, 'Fac...') - 1 AS facings_cell,
       list_position(cells, 'Long Description') - 1 AS description_cell,
       count(*) OVER (PARTITION BY file_path) - 1 AS data_lines
FROM clean_lines
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY page_no, row_no) = 1
