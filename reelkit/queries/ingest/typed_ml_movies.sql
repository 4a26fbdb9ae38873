-- The curated ML movies.
-- uses: read_ml_movies
SELECT movie_id, title, genres, string_split(genres, '|') AS genres_array FROM read_ml_movies
