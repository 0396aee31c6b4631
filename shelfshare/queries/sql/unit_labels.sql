SELECT DISTINCT store_number, dbkey, geography, price_zone, state, pog FROM shelf_fact
