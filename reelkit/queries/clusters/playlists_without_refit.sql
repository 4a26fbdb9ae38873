-- The top 50 of each supplied centre.
-- uses: assign_to_centres, sentiment_scoring
SELECT cluster, CAST(row_number() OVER playlist AS INTEGER) AS rank_in_cluster,
       count(*) OVER (PARTITION BY cluster) AS cluster_size, item_id, nf_title, mood, compound, release_year
FROM assign_to_centres JOIN sentiment_scoring USING (item_id)
WINDOW playlist AS (PARTITION BY cluster ORDER BY compound DESC, release_year DESC, nf_title, item_id)
QUALIFY rank_in_cluster <= 50
