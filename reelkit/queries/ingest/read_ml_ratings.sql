-- The ML ratings as typed values, with their time and the text they were delivered as.
SELECT user_id, movie_id, CASE WHEN isfinite(stars) THEN stars END AS rating, epoch_s, delivered_on, raw_text,
       CASE WHEN epoch_s BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(epoch_s * 1000000) END AS event_ts
FROM (
    SELECT TRY_CAST(regexp_extract(r.user_id, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT) AS user_id,
           TRY_CAST(regexp_extract(r.movie_id, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT) AS movie_id,
           TRY_CAST(regexp_extract(r.epoch_s, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT) AS epoch_s,
           TRY_CAST(regexp_extract(
               r.rating, '^[[:space:]]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[[:space:]]*$', 1
           ) AS DOUBLE) AS stars,
           concat(r.user_id, ',', r.movie_id, ',', r.rating, ',', r.epoch_s) AS raw_text,
           delivered_on
    FROM ml_ratings r
)
