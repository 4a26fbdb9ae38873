-- Each user's latest rating of each movie.
-- uses: unified_ratings
SELECT source, user_id, movie_id, rating, event_ts, count(*) OVER opinion AS n_rows
FROM unified_ratings
WHERE user_id IS NOT NULL AND rating IS NOT NULL AND event_ts IS NOT NULL
WINDOW opinion AS (PARTITION BY source, user_id, movie_id)
QUALIFY row_number() OVER (opinion ORDER BY event_ts DESC, rating DESC) = 1
