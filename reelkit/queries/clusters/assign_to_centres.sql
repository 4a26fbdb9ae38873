-- The nearest supplied centre of every title.
-- uses: build_features, centre_slots
SELECT item_id, centre_id AS cluster, sum(pow(feature - coordinate, 2) ORDER BY slot) AS sq_distance
FROM build_features JOIN centre_slots USING (slot)
GROUP BY item_id, centre_id
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY sq_distance, centre_id) = 1
