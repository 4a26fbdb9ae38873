-- The distinct moods of each ML movie.
-- uses: catalog_links, sentiment_scoring
SELECT DISTINCT movie_id, mood FROM catalog_links JOIN sentiment_scoring USING (item_id)
