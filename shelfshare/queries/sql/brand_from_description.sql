SELECT long_description,
       nullif(array_to_string([word FOR word IN regexp_split_to_array(long_description, '[^\pL\pN_]+')
                               IF regexp_full_match(word, '[A-Z][A-Z]+')][1:2], ' '), '') AS label_brand,
       count(*) AS row_count
FROM shelf_positions WHERE long_description IS NOT NULL GROUP BY long_description
