-- The true counts that the audience sketches estimate.
-- uses: unified_ratings, movie_moods
SELECT coalesce(m.mood, 'all') AS mood, coalesce(CAST(year(event_ts) AS VARCHAR), 'all') AS period,
       count(DISTINCT (source, user_id)) AS n_users
FROM unified_ratings JOIN movie_moods m USING (movie_id)
WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
GROUP BY CUBE (m.mood, year(event_ts))
HAVING count(*) > 0
