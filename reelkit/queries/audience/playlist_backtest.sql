-- The hits, among the likes from 2018 on, of personal lists made from earlier ratings in three ways.
-- uses: latest_ratings, movie_moods, mood_playlists, sentiment_scoring, catalog_links
WITH past AS (FROM latest_ratings WHERE event_ts < TIMESTAMP '2018-01-01'),
likes AS (FROM latest_ratings WHERE event_ts >= TIMESTAMP '2018-01-01' AND rating >= 4),
users AS (
    SELECT source, user_id, mood
    FROM past JOIN movie_moods USING (movie_id) SEMI JOIN likes USING (source, user_id)
    GROUP BY source, user_id, mood
    WINDOW by_liking AS (PARTITION BY source, user_id ORDER BY sum(rating) / count(*) DESC, count(*) DESC, mood)
    QUALIFY row_number() OVER by_liking = 1
),
rated AS (
    SELECT mood, item_id, count(*) AS n, (sum(rating) + 20 * (SELECT avg(rating) FROM past)) / (count(*) + 20) AS score
    FROM sentiment_scoring JOIN catalog_links USING (item_id) JOIN past USING (movie_id)
    WHERE release_year IS NOT NULL
    GROUP BY mood, item_id
),
places AS (
    SELECT 'sentiment' AS strategy, mood AS for_mood, item_id, rank_in_mood AS place FROM mood_playlists
    UNION ALL
    SELECT 'rated', mood, item_id, row_number() OVER (PARTITION BY mood ORDER BY score DESC, n DESC, item_id) FROM rated
    UNION ALL
    SELECT 'popular', NULL, item_id, row_number() OVER (ORDER BY n DESC, item_id) FROM rated
),
lists AS (
    SELECT strategy, source, user_id, item_id,
           row_number() OVER (PARTITION BY strategy, source, user_id ORDER BY place) AS list_rank
    FROM users JOIN places ON place <= 100 AND mood = coalesce(for_mood, mood)
    ANTI JOIN (FROM past JOIN catalog_links USING (movie_id)) USING (source, user_id, item_id)
    QUALIFY list_rank <= 10
),
hits AS (
    SELECT strategy, source, user_id, count(*) AS n, min(list_rank) AS first_rank
    FROM lists SEMI JOIN (FROM likes JOIN catalog_links USING (movie_id)) USING (source, user_id, item_id)
    GROUP BY ALL
)
SELECT strategy, source, count(*) AS n_users, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_hits,
       coalesce(max(n_items), 0) AS n_items,
       count(n) / count(*) AS hit_rate, avg(coalesce(1 / first_rank, 0)) AS mean_reciprocal_rank
FROM (SELECT *, unnest(['sentiment', 'rated', 'popular']) AS strategy FROM users)
LEFT JOIN hits USING (strategy, source, user_id)
LEFT JOIN (SELECT strategy, source, count(DISTINCT item_id) AS n_items FROM lists GROUP BY ALL) USING (strategy, source)
GROUP BY strategy, source
