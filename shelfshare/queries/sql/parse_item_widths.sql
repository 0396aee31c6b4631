SELECT upc,
       CASE upper(replace(brand, ' ', ''))
           WHEN '' THEN NULL WHEN 'QUEMBER' THEN 'QUEMBERS' WHEN 'PVL' THEN 'PRIVATELABEL'
           ELSE upper(replace(brand, ' ', ''))
       END AS brand,
       width AS width_text,
       CASE WHEN regexp_full_match(found, '[0-9]+\.?[0-9]+') THEN found::DOUBLE END AS width
FROM (SELECT *, regexp_extract(width, '[0-9]+.[0-9]+') AS found FROM item_master)
