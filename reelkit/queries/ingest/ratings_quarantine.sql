-- The rejected ratings of both sources.
-- uses: read_ml_ratings, read_nf_lines
SELECT source,
       CASE WHEN movie_id IS NULL THEN 'movie' WHEN user_id IS NULL THEN 'user'
            WHEN rating IS NULL OR rating NOT BETWEEN 0.5 AND 5 THEN 'rating'
            WHEN event_ts IS NULL THEN 'time' END AS reason,
       raw_text, file_name, line_no
FROM (
    SELECT 'nf' AS source, user_id, nf_movie_id AS movie_id, rating, CAST(rated_on AS TIMESTAMP) AS event_ts,
           raw_line AS raw_text, file_name, line_no
    FROM read_nf_lines WHERE NOT is_header
    UNION ALL SELECT 'ml', user_id, movie_id, rating, event_ts, raw_text, NULL, NULL FROM read_ml_ratings
)
WHERE reason IS NOT NULL
