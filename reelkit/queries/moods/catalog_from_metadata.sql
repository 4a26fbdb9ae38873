-- The movies of the metadata export.
SELECT item_id, title AS nf_title, nullif(description, '') AS nf_description, nullif(listed_in, '') AS categories,
       TRY_CAST(regexp_extract(release_year, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INTEGER) AS release_year
FROM title_metadata
WHERE lower(title_type) = 'movie' AND title <> ''
