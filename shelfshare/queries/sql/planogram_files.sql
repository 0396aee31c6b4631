WITH files AS (
    SELECT file_path, max(page_no) AS page_count, count(*) AS token_count,
           string_split(replace(file_path, '\', '/'), '/')[-1] AS name
    FROM pog_tokens GROUP BY file_path
), keyed AS (
    SELECT *, lower(right(name, 4)) = '.pdf' AS is_pdf, string_split(name[:-5], '-')[-1] AS piece,
           CASE WHEN is_pdf AND regexp_full_match(piece, '[0-9]{1,18}') THEN piece::BIGINT END AS dbkey
    FROM files
)
SELECT file_path, dbkey, page_count, token_count,
       CASE WHEN NOT is_pdf THEN 'not_pdf'
            WHEN dbkey IS NULL THEN 'no_key'
            WHEN count(*) OVER (PARTITION BY dbkey) > 1 THEN 'repeated_key'
            ELSE 'ok'
       END AS status
FROM keyed
