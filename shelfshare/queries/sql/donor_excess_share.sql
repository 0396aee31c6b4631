SELECT store_number, dbkey, brand, cohort,
       coalesce(brand_index <= 80, false) AND brand NOT IN ('ZORVI', 'QUEMBERS') AS is_donor,
       if(is_donor, space_share - sales_share, 0) AS excess_share
FROM shelf_fact JOIN store_cohorts USING (store_number, dbkey)
