-- The current ML ratings, compared with those that were current before 2018.
-- uses: read_ml_ratings
WITH states AS (
    SELECT user_id, movie_id, max({'time': event_ts, 'stars': rating}) AS final,
           max({'time': event_ts, 'stars': rating}) FILTER (delivered_on < DATE '2018-01-01') AS start
    FROM read_ml_ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY user_id, movie_id
)
SELECT user_id, movie_id, final.stars AS rating, final.time AS event_ts,
       CASE WHEN start IS NULL THEN 'inserted' WHEN start <> final THEN 'updated' ELSE 'unchanged' END AS change_kind
FROM states
