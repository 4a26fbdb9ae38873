-- The top 100 of each mood.
-- uses: sentiment_scoring
SELECT mood, CAST(row_number() OVER playlist AS INTEGER) AS rank_in_mood,
       item_id, nf_title, compound, release_year, categories
FROM sentiment_scoring
WHERE release_year IS NOT NULL
WINDOW playlist AS (PARTITION BY mood ORDER BY compound DESC, release_year DESC, nf_title, item_id)
QUALIFY rank_in_mood <= 100
