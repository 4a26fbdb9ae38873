-- Listed movies that are in no pair.
-- uses: keyed_nf_titles, keyed_ml_movies, bridge_titles, typed_nf_ratings, typed_ml_ratings
WITH missed AS (
    SELECT 'nf' AS source, nf_movie_id AS title_id, canon, canon IN (SELECT canon FROM keyed_ml_movies) AS is_shared
    FROM keyed_nf_titles ANTI JOIN bridge_titles USING (nf_movie_id)
    UNION ALL
    SELECT 'ml', movie_id, canon, canon IN (SELECT canon FROM keyed_nf_titles)
    FROM keyed_ml_movies ANTI JOIN bridge_titles USING (movie_id)
), rated AS (
    SELECT 'nf' AS source, nf_movie_id AS title_id, count(*) AS n FROM typed_nf_ratings GROUP BY nf_movie_id
    UNION ALL SELECT 'ml', movie_id, count(*) FROM typed_ml_ratings GROUP BY movie_id
)
SELECT source, title_id,
       CASE WHEN count(canon) = 0 THEN 'no_key' WHEN bool_or(is_shared) THEN 'other_year'
            ELSE 'no_partner' END AS reason,
       coalesce(max(n), 0) AS lost_ratings
FROM missed LEFT JOIN rated USING (source, title_id)
GROUP BY source, title_id
