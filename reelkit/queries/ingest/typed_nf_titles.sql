-- The NF titles from the CSV edition.
WITH split AS (
    SELECT list_transform(
        regexp_extract_all(raw_record || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
    ) AS fields
    FROM nf_titles_csv
    WHERE regexp_matches(raw_record, '[^[:space:]]')
)
SELECT TRY_CAST(regexp_extract(fields[1], '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT) AS nf_movie_id,
       TRY_CAST(regexp_extract(fields[2], '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INTEGER) AS nf_release_year,
       nullif(fields[3], '') AS nf_title_raw,
       trim(nullif(fields[3], ''), ' ') AS nf_title
FROM split
