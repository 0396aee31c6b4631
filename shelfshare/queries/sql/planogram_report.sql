SELECT pog, recommended_brand, count(*) AS units, avg(space_allocation) AS avg_allocation, avg(rate) AS avg_rate,
       avg(space_allocation) * avg(rate) AS avg_opportunity
FROM store_opportunity GROUP BY ALL
