SELECT store_number, dbkey, sum(dollar_sales) AS total_sales, sum(space) AS total_space,
       count(dollar_sales) AS brands_sold, count(space) AS brands_shelved
FROM shelf_fact GROUP BY ALL
