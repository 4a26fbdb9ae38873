-- The nearest supplied centre of every dated ML movie.
-- uses: encoded_new_titles, centre_slots
SELECT item_id, nf_title, release_year, compound, mood, main_cat, centre_id AS cluster
FROM encoded_new_titles JOIN centre_slots USING (slot)
GROUP BY row_id, item_id, nf_title, release_year, compound, mood, main_cat, centre_id
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY sum(pow(feature - coordinate, 2) ORDER BY slot), centre_id) = 1
