-- Connected entries, found by following links from every ML movie until nothing new is reached.
-- uses: bridge_titles, catalog_links
WITH RECURSIVE pairs AS (
    SELECT 'nf' AS source, nf_movie_id AS title_id, movie_id FROM bridge_titles
    UNION ALL SELECT 'catalog', item_id, movie_id FROM catalog_links
), edges AS (
    SELECT source, title_id, 'ml' AS to_source, movie_id AS to_id FROM pairs
    UNION ALL SELECT 'ml', movie_id, source, title_id FROM pairs
), reached AS (
    SELECT 'ml' AS source, movie_id AS title_id, movie_id AS origin FROM pairs
    UNION SELECT to_source, to_id, origin FROM reached JOIN edges USING (source, title_id)
)
SELECT source, title_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY source, title_id
