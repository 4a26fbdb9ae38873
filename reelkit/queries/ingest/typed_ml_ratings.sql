-- The curated ML ratings.
-- uses: read_ml_ratings
SELECT user_id, movie_id, rating, epoch_s FROM read_ml_ratings
