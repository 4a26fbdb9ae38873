-- Unified ratings per source.
-- uses: unified_ratings
SELECT count(*) FILTER (source = 'ml') AS ml_rows, count(*) FILTER (source = 'nf') AS nf_rows, count(*) AS total_rows
FROM unified_ratings
