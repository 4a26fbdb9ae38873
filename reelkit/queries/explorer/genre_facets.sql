-- The genre menu.
-- uses: catalog_from_metadata, main_categories
SELECT main_cat, CAST(row_number() OVER (ORDER BY main_cat) AS INTEGER) AS list_rank, count(*) AS n_titles
FROM catalog_from_metadata JOIN main_categories USING (item_id)
WHERE release_year IS NOT NULL
GROUP BY main_cat
