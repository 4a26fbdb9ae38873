-- The catalog derived from ML titles and genres.
-- uses: typed_ml_movies
SELECT movie_id AS item_id, title AS nf_title,
       concat_ws(' ', 'A movie tagged as', categories, 'titled', title) AS nf_description, categories,
       CAST(regexp_extract_all(title, '\(([0-9]{4})\)', 1)[-1] AS INTEGER) AS release_year
FROM (SELECT *, coalesce(nullif(genres, '(no genres listed)'), 'General') AS categories FROM typed_ml_movies)
