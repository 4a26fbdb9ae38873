-- The default year range.
-- uses: catalog_from_metadata
SELECT coalesce(min(release_year), 0) AS year_lo, coalesce(max(release_year), 3000) AS year_hi
FROM catalog_from_metadata
WHERE release_year > 0
