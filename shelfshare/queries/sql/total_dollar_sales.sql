SELECT sum(dollar_sales) FILTER (isfinite(dollar_sales)) AS total_sales,
       count(*) FILTER (isfinite(dollar_sales)) AS summed_rows,
       count(*) - summed_rows AS skipped_rows
FROM store_sales
