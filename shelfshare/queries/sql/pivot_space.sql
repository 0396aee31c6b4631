SELECT dbkey,
       sum(space) FILTER (brand = 'ZORVI') AS zorvi_space,
       sum(space_share) FILTER (brand = 'ZORVI') AS zorvi_share,
       sum(space) FILTER (brand = 'QUEMBERS') AS quembers_space,
       sum(space_share) FILTER (brand = 'QUEMBERS') AS quembers_share,
       sum(space) FILTER (brand = 'PRIVATELABEL') AS privatelabel_space,
       sum(space_share) FILTER (brand = 'PRIVATELABEL') AS privatelabel_share,
       sum(space) FILTER (brand = 'TOLVANE') AS tolvane_space,
       sum(space_share) FILTER (brand = 'TOLVANE') AS tolvane_share,
       sum(space) FILTER (brand = 'OLDFENNICK') AS oldfennick_space,
       sum(space_share) FILTER (brand = 'OLDFENNICK') AS oldfennick_share,
       sum(space) FILTER (NOT listed) AS other_space,
       sum(space_share) FILTER (NOT listed) AS other_share
FROM (SELECT *, brand IN ('ZORVI', 'QUEMBERS', 'PRIVATELABEL', 'TOLVANE', 'OLDFENNICK') AS listed FROM brand_space_share)
GROUP BY ALL
