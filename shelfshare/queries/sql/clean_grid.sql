SELECT file_path, page_no, row_no,
       cells[1] AS cell_0, cells[2] AS cell_1, cells[3] AS cell_2, cells[4] AS cell_3, cells[5] AS cell_4,
       cells[6] AS cell_5, cells[7] AS cell_6, cells[8] AS cell_7, cells[9] AS cell_8, cells[10] AS cell_9,
       cells[11] AS cell_10, cells[12] AS cell_11, cells[13] AS cell_12
FROM clean_lines
