-- The NF ratings, each with the movie of the header above it.
-- uses: read_nf_lines
SELECT nf_movie_id, user_id, rating, rated_on FROM read_nf_lines WHERE NOT is_header
