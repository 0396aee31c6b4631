SELECT store_number, dbkey, brand, cohort, total_space, total_space * excess_share AS wasted_space
FROM donor_excess_share JOIN unit_totals USING (store_number, dbkey)
WHERE is_donor
