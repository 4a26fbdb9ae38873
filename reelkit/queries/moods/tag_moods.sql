-- The mean sentiment of each movie's distinct tags.
-- uses: typed_ml_tags, text_scores
SELECT movie_id, count(*) AS n_tags, count(*) FILTER (compound <> 0) AS n_scored,
       coalesce(sum(round(compound * 10000)) / (nullif(n_scored, 0) * 10000), 0) AS avg_compound,
       CASE WHEN avg_compound <= -0.35 THEN 'Dark' WHEN avg_compound < 0.15 THEN 'Neutral'
            WHEN avg_compound < 0.45 THEN 'Positive' ELSE 'Inspirational' END AS mood
FROM (SELECT DISTINCT user_id, movie_id, tag FROM typed_ml_tags WHERE movie_id IS NOT NULL)
JOIN text_scores ON tag = text
GROUP BY movie_id
