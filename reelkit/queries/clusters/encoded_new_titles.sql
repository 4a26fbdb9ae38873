-- The dated ML movies, numbered, with their z-score in every slot of the metadata catalog's model.
-- uses: catalog_from_movies, text_scores, category_labels, feature_model_stats
WITH titles AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, item_id, nf_title, release_year, compound, mood, main_cat
    FROM catalog_from_movies
    JOIN text_scores ON nf_description = text
    JOIN category_labels ON categories = category_list
    WHERE release_year IS NOT NULL
)
SELECT titles.*, slot,
       CASE slot WHEN 0 THEN compound WHEN 1 THEN sin((release_year - 2e3) / 10)
            WHEN 2 THEN cos((release_year - 2e3) / 10) ELSE CAST(main_cat = slot_name AS DOUBLE) END AS value,
       coalesce((value - slot_mean) / nullif(slot_stddev, 0), 0) AS feature
FROM titles, feature_model_stats
