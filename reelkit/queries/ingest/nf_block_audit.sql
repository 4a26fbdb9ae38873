-- One row per block of the NF rating files.
-- uses: read_nf_lines, typed_nf_titles
WITH blocks AS (
    SELECT file_name, min(line_no) AS start_line, max(header_id) AS nf_movie_id,
           count(*) FILTER (NOT is_header) AS n_lines,
           count(*) FILTER (NOT is_header AND (user_id IS NULL OR rating IS NULL OR rated_on IS NULL)) AS n_bad_lines
    FROM read_nf_lines
    GROUP BY file_name, block_no
)
SELECT *, count(nf_movie_id) OVER (PARTITION BY nf_movie_id) > 1 AS is_repeated,
       EXISTS (FROM typed_nf_titles t WHERE t.nf_movie_id = blocks.nf_movie_id) AS is_listed
FROM blocks
