-- The titles that fit each request. Patterns are limited here to the syntax that Java and RE2 share.
-- uses: dated_titles, year_bounds
WITH requests AS (
    SELECT request_id, coalesce(genre, (SELECT min(main_cat) FROM dated_titles)) AS main_cat,
           coalesce(r.year_lo, b.year_lo) AS year_lo, coalesce(r.year_hi, b.year_hi) AS year_hi,
           regexp_replace(coalesce(title_query, ''), '^[[:space:]\p{Z}]+|[[:space:]\p{Z}]+$', '', 'g') AS pattern
    FROM explorer_requests r, year_bounds b
)
SELECT request_id, item_id, nf_title, main_cat, release_year, mood, compound
FROM requests JOIN dated_titles USING (main_cat)
WHERE release_year BETWEEN year_lo AND year_hi AND TRY(regexp_matches(nf_title, pattern, 'i'))
