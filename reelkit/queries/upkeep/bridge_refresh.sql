-- The bridge over all ML movies, compared with the bridge over those delivered before 2018.
-- uses: keyed_nf_titles, keyed_ml_movies, bridge_titles
WITH earlier AS (
    SELECT DISTINCT nf_movie_id, movie_id,
           CASE WHEN nf_release_year = ml_year THEN 'strict' ELSE 'fallback' END AS old_tier
    FROM keyed_nf_titles JOIN keyed_ml_movies USING (canon)
    WHERE delivered_on < DATE '2018-01-01'
    QUALIFY old_tier = max(old_tier) OVER (PARTITION BY nf_movie_id)
), later AS (
    SELECT nf_movie_id, movie_id, CASE WHEN nf_release_year = ml_year THEN 'strict' ELSE 'fallback' END AS new_tier
    FROM bridge_titles
)
SELECT nf_movie_id, movie_id,
       CASE WHEN old_tier IS NULL THEN 'added' WHEN new_tier IS NULL THEN 'removed' ELSE 'kept' END AS change_kind,
       old_tier, new_tier
FROM earlier FULL JOIN later USING (nf_movie_id, movie_id)
