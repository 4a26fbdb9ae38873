-- The NF titles from the text edition. In ISO-8859-1 every byte is the code point of its character.
WITH decoded AS (
    SELECT array_to_string(
        list_transform(regexp_extract_all(hex(raw_bytes), '..'), lambda pair: chr(CAST('0x' || pair AS INTEGER))), ''
    ) AS line
    FROM nf_titles_txt
), split AS (
    SELECT split_part(line, ',', 1) AS id, split_part(line, ',', 2) AS year,
           regexp_replace(line, '^[^,]*,[^,]*,', '') AS rest
    FROM decoded
    WHERE line LIKE '%,%,%'
)
SELECT TRY_CAST(regexp_extract(id, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT) AS nf_movie_id,
       TRY_CAST(regexp_extract(year, '^[0-9]+$') AS INTEGER) AS nf_release_year,
       rest AS nf_title_raw,
       trim(rest, ' ') AS nf_title
FROM split
WHERE nf_movie_id IS NOT NULL
