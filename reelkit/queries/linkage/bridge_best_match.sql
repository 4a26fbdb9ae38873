-- The pair nearest in year for each NF movie.
-- uses: bridge_titles
SELECT nf_movie_id, movie_id, abs(CAST(nf_release_year AS BIGINT) - ml_year) AS year_gap,
       CASE WHEN year_gap = 0 THEN 'strict' ELSE 'fallback' END AS tier,
       count(*) OVER (PARTITION BY nf_movie_id) AS n_candidates
FROM bridge_titles
QUALIFY row_number() OVER (PARTITION BY nf_movie_id ORDER BY year_gap NULLS LAST, movie_id) = 1
