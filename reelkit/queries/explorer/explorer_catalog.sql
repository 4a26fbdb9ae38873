-- The titles in browsing order.
-- uses: dated_titles
SELECT item_id, nf_title, main_cat, release_year, mood, compound,
       row_number() OVER (ORDER BY main_cat, release_year, compound, nf_title, item_id) - 1 AS sort_position
FROM dated_titles
