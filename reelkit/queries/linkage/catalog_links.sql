-- Links from described titles to ML movies.
-- uses: catalog_from_metadata, keyed_ml_movies
WITH items AS (
    SELECT item_id, release_year,
           lower(regexp_replace(nf_title, '[[:space:]]*\([0-9]{4}\)[[:space:]]*$', '')) AS lowered,
           nullif(regexp_replace(lowered, '^[[:space:]]*(the|a|an)[[:space:]]+|[^a-z0-9]', '', 'g'), '') AS canon
    FROM catalog_from_metadata
)
SELECT DISTINCT item_id, movie_id, CASE WHEN release_year = ml_year THEN 'strict' ELSE 'fallback' END AS tier
FROM items JOIN keyed_ml_movies USING (canon)
QUALIFY tier = max(tier) OVER (PARTITION BY item_id)
