-- One row per rating and bridge pair.
-- uses: unified_ml_ratings, typed_nf_ratings, bridge_titles
SELECT * FROM unified_ml_ratings
UNION ALL
SELECT 'nf', user_id, movie_id, nf_movie_id, rating, CAST(rated_on AS TIMESTAMP)
FROM typed_nf_ratings JOIN bridge_titles USING (nf_movie_id)
