SELECT * FROM store_planograms WHERE coalesce(length(desc9), 0) <= 20 AND coalesce(length(pog_name), 0) <= 20
