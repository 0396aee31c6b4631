SELECT *, coalesce(list_sum([*COLUMNS('_space$')]), 0) AS total_space
FROM (SELECT dbkey, CASE WHEN isfinite(COLUMNS('_space$')) THEN COLUMNS('_space$') END FROM ready_space)
