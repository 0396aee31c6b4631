SELECT state,
       (row_number() OVER (PARTITION BY state ORDER BY dollar_opportunity DESC, store_number, dbkey))::INT AS state_rank,
       store_number, dbkey, geography, recommended_brand, dollar_opportunity
FROM store_opportunity JOIN unit_labels USING (store_number, dbkey)
QUALIFY state_rank <= 10
