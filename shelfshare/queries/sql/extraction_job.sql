WITH units AS (
    SELECT DISTINCT workbook, store_number, dbkey, geography, price_zone, state, pog
    FROM store_list_clean JOIN workbook_sales_job USING (store_number) SEMI JOIN planogram_space_job USING (dbkey)
), unit_brands AS (
    SELECT units.*, brand FROM units JOIN workbook_sales_job USING (workbook, store_number)
    UNION
    SELECT units.*, brand FROM units JOIN planogram_space_job USING (dbkey)
)
SELECT workbook, store_number, dbkey, brand, u.geography, u.price_zone, state, pog,
       dollar_sales, sales_share, space, space_share,
       sales_share / nullif(space_share, 0) * 100 AS brand_index,
       dollar_sales / nullif(space, 0) AS dollars_per_inch
FROM unit_brands u
LEFT JOIN workbook_sales_job USING (workbook, store_number, brand)
LEFT JOIN planogram_space_job USING (dbkey, brand)
