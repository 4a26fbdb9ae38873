"""Explicit schemas for the input datasets.

Raw exports are read as strings and cast later, so a malformed value becomes null instead of failing the job.
"""

ML_RATINGS = "user_id string, movie_id string, rating string, epoch_s string"
ML_MOVIES = "movie_id string, title string, genres string"
ML_TAGS = "user_id string, movie_id string, tag string, epoch_s string"

NF_TITLE_FIELDS = "nf_movie_id string, nf_release_year string, nf_title_raw string"
NF_TITLE_RECORDS = "file_name string, record_no bigint, raw_record string"
NF_TITLE_LINES = "file_name string, line_no bigint, raw_bytes binary"
NF_RATING_LINES = "file_name string, line_no bigint, raw_line string"

TITLE_FIELDS = ("title_type", "title", "description", "listed_in", "release_year")
_TITLE_FIELDS_DDL = ", ".join(f"{name} string" for name in TITLE_FIELDS)
TITLE_METADATA = f"item_id bigint, {_TITLE_FIELDS_DDL}"
TITLE_BLURBS = "item_id bigint, description string"
TITLE_REVISIONS = f"item_id bigint, revised_at timestamp, {_TITLE_FIELDS_DDL}"

SENTIMENT_LEXICON = "token string, valence double, modifier_kind string"
EMOJI_MEANINGS = "emoji string, meaning string"
CENTRES = "centre_id bigint, coordinates array<double>"
EXPLORER_REQUESTS = "request_id bigint, genre string, year_lo int, year_hi int, title_query string, top_n int"
