-- The two sources' mean ratings of linked movies, compared per tier.
-- uses: bridge_titles, typed_ml_ratings, typed_nf_ratings
SELECT CASE WHEN nf_release_year = ml_year THEN 'strict' ELSE 'fallback' END AS tier,
       count(*) AS n_pairs, avg(nf - ml) AS mean_gap, avg(abs(nf - ml)) AS mean_abs_gap,
       CASE WHEN min(ml) < max(ml) AND min(nf) < max(nf) THEN corr(ml, nf) END AS correlation
FROM bridge_titles
JOIN (SELECT movie_id, avg(rating) AS ml FROM typed_ml_ratings GROUP BY ALL) USING (movie_id)
JOIN (SELECT nf_movie_id, avg(rating) AS nf FROM typed_nf_ratings GROUP BY ALL) USING (nf_movie_id)
WHERE ml IS NOT NULL AND nf IS NOT NULL
GROUP BY tier
