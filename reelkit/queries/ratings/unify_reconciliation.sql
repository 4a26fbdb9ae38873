-- What became of each source's ratings.
-- uses: typed_ml_ratings, typed_nf_ratings, bridge_titles, unified_ratings
WITH fates AS (
    SELECT 'ml' AS source, movie_id AS movie, (SELECT count(*) FROM bridge_titles b WHERE b.movie_id = r.movie_id) AS n
    FROM typed_ml_ratings r
    UNION ALL
    SELECT 'nf', nf_movie_id, (SELECT count(*) FROM bridge_titles b WHERE b.nf_movie_id = r.nf_movie_id)
    FROM typed_nf_ratings r
)
SELECT s.source, count(n) AS input_rows, count(n) FILTER (movie IS NULL) AS no_movie_rows,
       count(movie) FILTER (n = 0) AS unbridged_rows, count(*) FILTER (n > 0) AS bridged_rows,
       CAST(coalesce(sum(n - 1) FILTER (n > 0), 0) AS BIGINT) AS extra_rows,
       (SELECT count(*) FROM unified_ratings u WHERE u.source = s.source) AS unified_rows
FROM (VALUES ('ml'), ('nf')) s(source) LEFT JOIN fates USING (source)
GROUP BY s.source
