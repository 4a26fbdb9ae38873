-- The 100 best rated titles of each mood.
-- uses: sentiment_scoring, catalog_links, latest_ratings
SELECT mood, CAST(row_number() OVER playlist AS INTEGER) AS rank_in_mood, item_id, nf_title, n_ratings, score
FROM (
    SELECT mood, item_id, nf_title, count(*) AS n_ratings,
           (sum(rating) + 20 * (SELECT avg(rating) FROM latest_ratings)) / (count(*) + 20) AS score
    FROM sentiment_scoring JOIN catalog_links USING (item_id) JOIN latest_ratings USING (movie_id)
    WHERE release_year IS NOT NULL
    GROUP BY mood, item_id, nf_title
)
WINDOW playlist AS (PARTITION BY mood ORDER BY score DESC, n_ratings DESC, item_id)
QUALIFY rank_in_mood <= 100
