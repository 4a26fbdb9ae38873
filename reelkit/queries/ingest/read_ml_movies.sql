-- The ML movies as typed values, with their delivery day.
SELECT TRY_CAST(regexp_extract(movie_id, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT) AS movie_id,
       nullif(title, '') AS title, nullif(genres, '') AS genres, delivered_on
FROM ml_movies
