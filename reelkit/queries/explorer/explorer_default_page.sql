-- The 50 most intense titles of the first genre, with their headline figures.
-- uses: dated_titles, genre_facets, year_bounds
WITH listed AS (
    SELECT CAST(row_number() OVER intensity AS INTEGER) AS place,
           item_id, nf_title, main_cat, release_year, mood, compound, n_titles AS genre_size
    FROM dated_titles JOIN genre_facets USING (main_cat) JOIN year_bounds ON release_year BETWEEN year_lo AND year_hi
    WHERE list_rank = 1
    WINDOW intensity AS (ORDER BY abs(compound) DESC, release_year DESC, compound, nf_title, item_id)
    QUALIFY place <= 50
)
SELECT place AS list_rank, * EXCLUDE (place), count(*) OVER () AS n_rows, avg(compound) OVER () AS avg_sentiment,
       max(release_year) FILTER (release_year > 0) OVER () AS newest_year
FROM listed
