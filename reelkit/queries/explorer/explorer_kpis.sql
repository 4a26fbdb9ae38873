-- Headline figures over the listed titles of each request.
-- uses: explorer_top_titles
SELECT request_id, count(item_id) AS n_rows, avg(compound) AS avg_sentiment,
       max(release_year) FILTER (release_year > 0) AS newest_year
FROM explorer_requests LEFT JOIN explorer_top_titles USING (request_id)
GROUP BY request_id
