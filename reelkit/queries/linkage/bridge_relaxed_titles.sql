-- Links for unbridged NF movies once trailing articles and accents are dropped.
-- uses: keyed_nf_titles, keyed_ml_movies, bridge_titles
WITH entries AS (
    SELECT 'nf' AS source, nf_movie_id AS id, nf_release_year AS year, lowered
    FROM keyed_nf_titles ANTI JOIN bridge_titles USING (nf_movie_id)
    UNION ALL SELECT 'ml', movie_id, ml_year, lowered FROM keyed_ml_movies
), keyed AS (
    SELECT *,
           regexp_replace(lowered, ', (the|a|an)$', '') AS shortened,
           regexp_replace(shortened, '^[[:space:]]*(the|a|an)[[:space:]]+', '') AS bare,
           nullif(regexp_replace(strip_accents(bare), '[^a-z0-9]', '', 'g'), '') AS relaxed
    FROM entries
)
SELECT DISTINCT nf.id AS nf_movie_id, ml.id AS movie_id,
       CASE WHEN nf.year = ml.year THEN 'strict' ELSE 'fallback' END AS tier
FROM keyed nf JOIN keyed ml ON nf.relaxed = ml.relaxed AND nf.source = 'nf' AND ml.source = 'ml'
QUALIFY tier = max(tier) OVER (PARTITION BY nf.id)
