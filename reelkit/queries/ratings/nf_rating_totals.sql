-- NF ratings per movie.
-- uses: typed_nf_ratings
SELECT nf_movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating, max(rated_on) AS last_rated_on
FROM typed_nf_ratings
WHERE nf_movie_id IS NOT NULL AND rating IS NOT NULL
GROUP BY nf_movie_id
