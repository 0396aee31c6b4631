SELECT file_path,
       (SELECT count(*) FROM printed_lines l WHERE l.file_path = f.file_path) AS total_lines,
       (SELECT count(*) FROM printed_lines l WHERE l.file_path = f.file_path AND list_contains(cells, ''))
           AS incomplete_lines,
       (SELECT count(*) - count(DISTINCT cells) FROM printed_lines l
        WHERE l.file_path = f.file_path AND NOT list_contains(cells, '')) AS repeated_lines,
       (SELECT count(*) FROM extract_placements p WHERE p.file_path = f.file_path) AS placements,
       (SELECT count(*) FROM extract_placements p ANTI JOIN item_master USING (upc)
        WHERE p.file_path = f.file_path) AS unknown_upcs
FROM planogram_files f
