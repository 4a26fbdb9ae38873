-- Ratings per mood, and the favourite mood, of every user.
-- uses: latest_ratings, movie_moods
SELECT source, user_id,
       coalesce(max(n) FILTER (mood = 'Dark'), 0) AS n_dark,
       coalesce(max(n) FILTER (mood = 'Neutral'), 0) AS n_neutral,
       coalesce(max(n) FILTER (mood = 'Positive'), 0) AS n_positive,
       coalesce(max(n) FILTER (mood = 'Inspirational'), 0) AS n_inspirational,
       first(mood ORDER BY mean DESC, n DESC, mood) AS favourite_mood,
       max(mean) AS favourite_avg
FROM (
    SELECT source, user_id, mood, count(*) AS n, sum(rating) / count(*) AS mean
    FROM latest_ratings JOIN movie_moods USING (movie_id)
    GROUP BY ALL
)
GROUP BY source, user_id
