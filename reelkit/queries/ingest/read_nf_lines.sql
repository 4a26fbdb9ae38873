-- Every line of the NF rating files, with its fields and the header above it.
WITH split AS (
    SELECT *, regexp_full_match(raw_line, '[0-9]+:') AS is_header, string_split(raw_line, ',') AS pieces,
           TRY_CAST(regexp_extract(raw_line, '^([0-9]+):$', 1) AS BIGINT) AS header_id
    FROM nf_rating_lines
)
SELECT file_name, line_no, raw_line, is_header, header_id,
       last_value(header_id IGNORE NULLS) OVER so_far AS nf_movie_id,
       count(*) FILTER (is_header) OVER so_far AS block_no,
       TRY_CAST(regexp_extract(pieces[1], '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT) AS user_id,
       TRY_CAST(regexp_extract(pieces[2], '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INTEGER) AS rating,
       CASE WHEN regexp_full_match(pieces[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND pieces[3] >= '0001'
            THEN TRY_CAST(pieces[3] AS DATE) END AS rated_on
FROM split
WINDOW so_far AS (PARTITION BY file_name ORDER BY line_no)
