-- The rows that the stages of both flows store, by source, mood or main category where a table has one.
-- uses: stored_row_counts, unified_ratings, sentiment_scoring, dated_titles, mood_playlists
SELECT output_name, 'all' AS group_name, n_rows FROM stored_row_counts WHERE output_name NOT LIKE 'unified%' AND n_rows > 0
UNION ALL SELECT 'unified_ratings', source, count(*) FROM unified_ratings GROUP BY source
UNION ALL SELECT 'catalog_from_metadata', 'all', count(*) FROM sentiment_scoring HAVING count(*) > 0
UNION ALL SELECT 'sentiment_scoring', mood, count(*) FROM sentiment_scoring GROUP BY mood
UNION ALL SELECT 'build_features', main_cat, count(*) FROM dated_titles GROUP BY main_cat
UNION ALL SELECT 'mood_clustering', mood, count(*) FROM dated_titles GROUP BY mood
UNION ALL SELECT 'mood_playlists', mood, count(*) FROM mood_playlists GROUP BY mood
UNION ALL SELECT 'explorer_clustering', main_cat, count(*) FROM dated_titles GROUP BY main_cat
