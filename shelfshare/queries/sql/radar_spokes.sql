SELECT store_number, dbkey, brand, u.geography, u.state, u.pog,
       coalesce(brand_index, 0) AS radius, brand_rank / brand_count * 2 * pi() AS theta,
       round_even(radius * cos(theta) * 100, 0) / 100 AS rad_x,
       round_even(radius * sin(theta) * 100, 0) / 100 AS rad_y
FROM store_cohorts JOIN unit_labels u USING (store_number, dbkey) CROSS JOIN brand_ranks
LEFT JOIN shelf_fact USING (store_number, dbkey, brand)
