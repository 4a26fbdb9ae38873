-- The NF titles that have an id, with their canonical title.
-- uses: typed_nf_titles
SELECT *, lower(regexp_replace(nf_title, '[[:space:]]*\([0-9]{4}\)[[:space:]]*$', '')) AS lowered,
       nullif(regexp_replace(lowered, '^[[:space:]]*(the|a|an)[[:space:]]+|[^a-z0-9]', '', 'g'), '') AS canon
FROM typed_nf_titles
WHERE nf_movie_id IS NOT NULL
