SELECT brand, count(*) AS units,
       count(*) FILTER (brand_index >= 120) AS over_units,
       count(*) FILTER (brand_index <= 80) AS under_units,
       count(*) - count(space) AS unshelved_units,
       sum(if(space IS NULL, dollar_sales, 0)) AS unshelved_sales,
       count(*) - count(dollar_sales) AS unsold_units,
       sum(if(dollar_sales IS NULL, space, 0)) AS unsold_space
FROM shelf_fact GROUP BY brand
