SELECT workbook, store_number, brand, 'long' AS layout, geography, price_zone, dollar_sales, sales_share
FROM single_sheet_shares
UNION ALL
SELECT workbook, store_number, brand, 'sheets', geography, price_zone, dollar_sales,
       dollar_sales / nullif(sum(dollar_sales) OVER (PARTITION BY workbook, store_number), 0)
FROM merge_brand_sheets
