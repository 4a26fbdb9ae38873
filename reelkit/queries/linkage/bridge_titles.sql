-- Pairs of equal canonical title; only those of equal year, if the NF movie has any.
-- uses: keyed_nf_titles, keyed_ml_movies
WITH matches AS (
    SELECT nf_movie_id, movie_id, nf_title, nf_release_year, title, ml_year, canon AS nf_canon,
           coalesce(nf_release_year = ml_year, false) AS is_strict
    FROM keyed_nf_titles JOIN keyed_ml_movies USING (canon)
    QUALIFY is_strict = bool_or(is_strict) OVER (PARTITION BY nf_movie_id)
)
SELECT * EXCLUDE (is_strict)
FROM matches
QUALIFY row_number() OVER (PARTITION BY nf_movie_id, movie_id ORDER BY nf_title, nf_release_year NULLS LAST, title) = 1
