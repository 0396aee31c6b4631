SELECT store_number, geography, price_zone,
       sum(dollar_sales) FILTER (brand = 'ZORVI') AS zorvi_sales,
       sum(sales_share) FILTER (brand = 'ZORVI') AS zorvi_share,
       sum(dollar_sales) FILTER (brand = 'QUEMBERS') AS quembers_sales,
       sum(sales_share) FILTER (brand = 'QUEMBERS') AS quembers_share,
       sum(dollar_sales) FILTER (brand = 'PRIVATELABEL') AS privatelabel_sales,
       sum(sales_share) FILTER (brand = 'PRIVATELABEL') AS privatelabel_share,
       sum(dollar_sales) FILTER (brand = 'TOLVANE') AS tolvane_sales,
       sum(sales_share) FILTER (brand = 'TOLVANE') AS tolvane_share,
       sum(dollar_sales) FILTER (brand = 'OLDFENNICK') AS oldfennick_sales,
       sum(sales_share) FILTER (brand = 'OLDFENNICK') AS oldfennick_share,
       sum(dollar_sales) FILTER (NOT listed) AS other_sales,
       sum(sales_share) FILTER (NOT listed) AS other_share
FROM (SELECT *, brand IN ('ZORVI', 'QUEMBERS', 'PRIVATELABEL', 'TOLVANE', 'OLDFENNICK') AS listed FROM store_sales_share)
GROUP BY ALL
