SELECT count(*) AS large_rows FROM store_sales WHERE isfinite(dollar_sales) AND dollar_sales > 1000000
