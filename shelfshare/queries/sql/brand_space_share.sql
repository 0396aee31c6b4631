SELECT *, space / nullif(sum(space) OVER (PARTITION BY dbkey), 0) AS space_share
FROM (SELECT dbkey, brand, coalesce(sum(facings * width), 0) AS space
      FROM position_space
      WHERE brand IS NOT NULL GROUP BY ALL)
