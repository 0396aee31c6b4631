SELECT 'shelf_fact' AS table_name, count(*) AS row_count, 13 AS column_count FROM shelf_fact
UNION ALL SELECT 'store_opportunity', count(*), 8 FROM store_opportunity
UNION ALL SELECT 'planogram_report', count(*), 6 FROM planogram_report
