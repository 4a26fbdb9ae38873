-- The main category of each movie.
-- uses: catalog_from_metadata, category_labels
SELECT item_id, categories, main_cat
FROM catalog_from_metadata JOIN category_labels ON categories IS NOT DISTINCT FROM category_list
