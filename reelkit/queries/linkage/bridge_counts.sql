-- Catalog sizes, and pairs per tier.
-- uses: typed_nf_titles, typed_ml_movies, bridge_titles
SELECT (SELECT count(*) FROM typed_nf_titles) AS nf_titles,
       (SELECT count(*) FROM typed_ml_movies) AS ml_titles,
       count(*) AS bridged_pairs,
       count(*) FILTER (nf_release_year = ml_year) AS strict_pairs,
       bridged_pairs - strict_pairs AS fallback_pairs
FROM bridge_titles
