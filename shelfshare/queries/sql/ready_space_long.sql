WITH single AS (
    SELECT * FROM (SELECT DISTINCT dbkey, CASE WHEN isfinite(COLUMNS('_space')) THEN COLUMNS('_space') END
                   FROM ready_space WHERE dbkey IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY dbkey) = 1
), figures (dbkey, brand, space, space_share) AS (
    SELECT dbkey, 'ZORVI', zorvi_space, zorvi_space_share FROM single
    UNION ALL SELECT dbkey, 'QUEMBERS', quember_space, quember_space_share FROM single
    UNION ALL SELECT dbkey, 'PRIVATELABEL', pvl_space, pvl_space_share FROM single
    UNION ALL SELECT dbkey, 'TOLVANE', tolvane_space, tolvane_space_share FROM single
    UNION ALL SELECT dbkey, 'OLDFENNICK', old_fennick_space, old_fennick_space_share FROM single
    UNION ALL SELECT dbkey, 'MARROWICK', marrowick_space, marrowick_space_share FROM single
)
SELECT * FROM figures WHERE space IS NOT NULL OR space_share IS NOT NULL
