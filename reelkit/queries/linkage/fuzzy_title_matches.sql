-- Every unbridged NF movie against every ML movie of its year, keeping titles within two edits.
-- uses: keyed_nf_titles, keyed_ml_movies, bridge_titles
SELECT nf_movie_id, movie_id, CAST(min(levenshtein(nf.canon, ml.canon)) AS INTEGER) AS edit_distance
FROM (FROM keyed_nf_titles ANTI JOIN bridge_titles USING (nf_movie_id)) nf
JOIN keyed_ml_movies ml ON nf_release_year = ml_year
WHERE length(nf.canon) >= 10 AND length(ml.canon) >= 10
GROUP BY nf_movie_id, movie_id
HAVING edit_distance <= 2
