-- ML ratings per genre and year.
-- uses: read_ml_ratings, typed_ml_movies
SELECT genre, CAST(year(event_ts) AS INTEGER) AS rating_year,
       count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating
FROM read_ml_ratings
JOIN (SELECT DISTINCT movie_id, unnest(genres_array) AS genre FROM typed_ml_movies) USING (movie_id)
WHERE genre <> '' AND rating IS NOT NULL AND event_ts IS NOT NULL
GROUP BY genre, rating_year
