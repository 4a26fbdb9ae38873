-- The curated ML tags.
SELECT TRY_CAST(regexp_extract(user_id, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT) AS user_id,
       TRY_CAST(regexp_extract(movie_id, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT) AS movie_id,
       nullif(tag, '') AS tag,
       TRY_CAST(regexp_replace(epoch_s, '[^0-9]', '', 'g') AS BIGINT) AS epoch_s
FROM ml_tags
