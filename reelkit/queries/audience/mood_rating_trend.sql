-- Latest ratings per source, month and mood.
-- uses: latest_ratings, movie_moods
SELECT source, CAST(date_trunc('month', event_ts) AS DATE) AS month_start, mood,
       count(*) AS n_ratings, avg(rating) AS avg_rating,
       count(*) / sum(count(*)) OVER (PARTITION BY source, month_start) AS mood_share
FROM latest_ratings JOIN movie_moods USING (movie_id)
GROUP BY source, month_start, mood
