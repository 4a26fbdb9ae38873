-- Statistics of each movie's latest ratings.
-- uses: latest_ratings
SELECT movie_id, count(*) FILTER (source = 'ml') AS n_ml, count(*) FILTER (source = 'nf') AS n_nf,
       avg(rating) AS avg_rating, stddev_samp(rating) AS stddev_rating, median(rating) AS median_rating,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM latest_ratings
GROUP BY movie_id
