-- The most intense titles of each request.
-- uses: explorer_matches
SELECT request_id, CAST(row_number() OVER intensity AS INTEGER) AS list_rank,
       item_id, nf_title, main_cat, release_year, mood, compound
FROM explorer_matches JOIN explorer_requests USING (request_id)
WINDOW intensity AS (
    PARTITION BY request_id ORDER BY abs(compound) DESC, release_year DESC, compound, nf_title, item_id
)
QUALIFY list_rank <= least(greatest(coalesce(top_n, 50), 10), 500)
