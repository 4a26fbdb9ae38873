-- The scored movies that have a release year, with their main category.
-- uses: sentiment_scoring, main_categories
SELECT s.*, main_cat FROM sentiment_scoring s JOIN main_categories USING (item_id) WHERE release_year IS NOT NULL
