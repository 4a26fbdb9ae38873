-- Missing, unreadable and readable values of every numeric field.
-- uses: typed_ml_ratings, typed_ml_movies, typed_ml_tags
WITH raw AS (
    SELECT 'ml_ratings' AS table_name, unnest(['user_id', 'movie_id', 'rating', 'epoch_s']) AS field_name,
           unnest([user_id, movie_id, rating, epoch_s]) AS text
    FROM ml_ratings
    UNION ALL SELECT 'ml_movies', 'movie_id', movie_id FROM ml_movies
    UNION ALL SELECT 'ml_tags', unnest(['user_id', 'movie_id', 'epoch_s']), unnest([user_id, movie_id, epoch_s])
    FROM ml_tags
    UNION ALL SELECT 'title_metadata', 'release_year', release_year FROM title_metadata
), delivered AS (
    SELECT table_name, field_name, count(*) AS n_rows, count(nullif(text, '')) AS n_present FROM raw GROUP BY ALL
), readable AS (
    SELECT 'ml_ratings' AS table_name, unnest(['user_id', 'movie_id', 'rating', 'epoch_s']) AS field_name,
           unnest([count(user_id), count(movie_id), count(rating), count(epoch_s)]) AS n_readable
    FROM typed_ml_ratings
    UNION ALL SELECT 'ml_movies', 'movie_id', count(movie_id) FROM typed_ml_movies
    UNION ALL SELECT 'ml_tags', unnest(['user_id', 'movie_id', 'epoch_s']),
                     unnest([count(user_id), count(movie_id), count(epoch_s)])
    FROM typed_ml_tags
    UNION ALL SELECT 'title_metadata', 'release_year',
        count(TRY_CAST(regexp_extract(release_year, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INTEGER))
    FROM title_metadata
)
SELECT table_name, field_name, coalesce(d.n_rows, 0) AS n_rows, coalesce(d.n_rows - n_present, 0) AS n_missing,
       coalesce(n_present - n_readable, 0) AS n_unreadable, n_readable
FROM readable LEFT JOIN delivered d USING (table_name, field_name)
