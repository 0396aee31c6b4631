WITH units AS (
    SELECT DISTINCT store_number, dbkey, geography, price_zone, state, pog
    FROM store_list_clean JOIN store_sales_share USING (store_number) SEMI JOIN brand_space_share USING (dbkey)
), unit_brands AS (
    SELECT units.*, brand FROM units JOIN store_sales_share USING (store_number)
    UNION
    SELECT units.*, brand FROM units JOIN brand_space_share USING (dbkey)
)
SELECT store_number, dbkey, brand, u.geography, u.price_zone, state, pog,
       dollar_sales, sales_share, space, space_share,
       sales_share / nullif(space_share, 0) * 100 AS brand_index,
       dollar_sales / nullif(space, 0) AS dollars_per_inch
FROM unit_brands u
LEFT JOIN store_sales_share USING (store_number, brand)
LEFT JOIN brand_space_share USING (dbkey, brand)
