-- The ML half of the unified ratings.
-- uses: read_ml_ratings, bridge_titles
SELECT 'ml' AS source, user_id, movie_id, nf_movie_id, rating, event_ts
FROM read_ml_ratings JOIN bridge_titles USING (movie_id)
