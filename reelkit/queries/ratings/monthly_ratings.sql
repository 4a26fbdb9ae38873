-- Distinct ML ratings per movie and month.
-- uses: read_ml_ratings
SELECT movie_id, CAST(date_trunc('month', event_ts) AS DATE) AS month_start,
       count(*) AS n_ratings, avg(rating) AS avg_rating
FROM (SELECT DISTINCT user_id, movie_id, rating, event_ts FROM read_ml_ratings)
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND event_ts IS NOT NULL
GROUP BY movie_id, month_start
