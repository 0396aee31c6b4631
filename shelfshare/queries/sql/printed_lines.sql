WITH words AS (
    SELECT file_path, page_no, x, y, trim(token, ' ') AS word,
           len([cut FOR cut IN [63, 120, 155, 199, 219, 335, 362, 389, 419, 450, 487, 513] IF cut <= x]) AS cell
    FROM (SELECT DISTINCT * FROM pog_tokens)
    WHERE isfinite(x) AND isfinite(y) AND word <> ''
), gaps AS (
    SELECT *, y - lag(y) OVER (PARTITION BY file_path, page_no ORDER BY y) AS gap FROM words
), numbered AS (
    SELECT *, (count(*) FILTER (gap IS NULL OR gap > 2) OVER (PARTITION BY file_path, page_no ORDER BY y))::INT AS row_no
    FROM gaps
), filled AS (
    SELECT file_path, page_no, row_no, cell, string_agg(word, ' ' ORDER BY x, y, word) AS text
    FROM numbered GROUP BY ALL
)
SELECT file_path, page_no, row_no, list(coalesce(text, '') ORDER BY cell) AS cells
FROM (SELECT DISTINCT file_path, page_no, row_no FROM filled) CROSS JOIN range(13) AS all_cells(cell)
LEFT JOIN filled USING (file_path, page_no, row_no, cell)
GROUP BY ALL
