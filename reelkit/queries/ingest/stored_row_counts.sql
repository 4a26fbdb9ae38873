-- The rows that each stage of the ratings flow stores.
-- uses: typed_ml_ratings, typed_ml_movies, typed_ml_tags, typed_nf_titles, typed_nf_ratings
-- uses: bridge_titles, unified_ratings
SELECT 'ml_ratings_etl' AS output_name, count(*) AS n_rows FROM typed_ml_ratings
UNION ALL SELECT 'ml_movies_etl', count(*) FROM typed_ml_movies
UNION ALL SELECT 'ml_tags_etl', count(*) FROM typed_ml_tags
UNION ALL SELECT 'nf_titles_ingest', count(*) FROM typed_nf_titles
UNION ALL SELECT 'nf_ratings_ingest', count(*) FROM typed_nf_ratings
UNION ALL SELECT 'bridge_titles', count(*) FROM bridge_titles
UNION ALL SELECT 'unified_ratings', count(*) FROM unified_ratings
UNION ALL SELECT 'unified_ml', count(*) FROM unified_ratings WHERE source = 'ml'
UNION ALL SELECT 'unified_nf', count(*) FROM unified_ratings WHERE source = 'nf'
