-- The ML movies that have an id, with their canonical title and trailing year.
-- uses: read_ml_movies
SELECT *, lower(regexp_replace(title, '[[:space:]]*\([0-9]{4}\)[[:space:]]*$', '')) AS lowered,
       nullif(regexp_replace(lowered, '^[[:space:]]*(the|a|an)[[:space:]]+|[^a-z0-9]', '', 'g'), '') AS canon,
       TRY_CAST(regexp_extract(title, '\(([0-9]{4})\)[[:space:]]*$', 1) AS INTEGER) AS ml_year
FROM read_ml_movies
WHERE movie_id IS NOT NULL
