"""Readers for landing tables: Parquet copies of the exports, stored as parsed fields or raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit import schemas
from reelkit.sources import filesystem
from reelkit.sources.files import LEGACY_ENCODING
from reelkit.sources.headed_csv import CSV_QUOTING

LINES_PER_CHUNK = 16_384
_DELIVERY_COLUMN_DDL = "delivered_on date"


class LandingTables:
    """``Inputs`` backed by a directory with one ``<name>.parquet`` per table, typed as in ``schemas``.

    - ``ml_ratings``, ``ml_movies``, ``ml_tags``: the CSV fields as strings, plus a ``delivered_on`` date.
    - ``nf_titles_csv``, ``nf_titles_txt``, ``nf_rating_lines``: unparsed records, numbered within each file.
    - ``title_metadata``, ``title_revisions``: catalog metadata and subsequent updates to its rows.
    - ``sentiment_lexicon``, ``start_centres``, ``explorer_requests``: small user-supplied tables.
    - ``title_blurbs``, ``sentiment_phrases``, ``emoji_meanings``: informal descriptions and their lookup tables.
    - ``embeddings``: precomputed ``(vec_id, embedding)`` vectors.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of a landing table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a landing table without transforming it."""
        if not filesystem.exists(self.spark, self.path(name)):
            raise FileNotFoundError(f"No table at {self.path(name)}")
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            self.path(name)
        )

    def ml_ratings(self) -> DataFrame:
        return self.read("ml_ratings", f"{schemas.ML_RATINGS}, {_DELIVERY_COLUMN_DDL}")

    def ml_movies(self) -> DataFrame:
        return self.read("ml_movies", f"{schemas.ML_MOVIES}, {_DELIVERY_COLUMN_DDL}")

    def ml_tags(self) -> DataFrame:
        return self.read("ml_tags", f"{schemas.ML_TAGS}, {_DELIVERY_COLUMN_DDL}")

    def nf_title_fields(self) -> DataFrame:
        records_df = self.read("nf_titles_csv", schemas.NF_TITLE_RECORDS).filter(
            F.col("raw_record").rlike(r"\S")
        )
        return records_df.select(
            F.inline(
                F.array(F.from_csv("raw_record", schemas.NF_TITLE_FIELDS, CSV_QUOTING))
            )
        )

    def nf_title_lines(self) -> DataFrame:
        lines_df = self.read("nf_titles_txt", schemas.NF_TITLE_LINES)
        return lines_df.select(F.decode("raw_bytes", LEGACY_ENCODING).alias("raw_line"))

    def nf_rating_lines(self) -> DataFrame:
        return self.read("nf_rating_lines", schemas.NF_RATING_LINES).selectExpr(
            "file_name",
            f"line_no div {LINES_PER_CHUNK} AS chunk",
            "line_no AS position",
            "raw_line",
        )

    def has_title_metadata(self) -> bool:
        return filesystem.exists(self.spark, self.path("title_metadata"))

    def title_metadata(self) -> DataFrame:
        return self.read("title_metadata", schemas.TITLE_METADATA)

    def title_revisions(self) -> DataFrame:
        return self.read("title_revisions", schemas.TITLE_REVISIONS)

    def sentiment_lexicon(self) -> DataFrame:
        return self.read("sentiment_lexicon", schemas.SENTIMENT_LEXICON)

    def title_blurbs(self) -> DataFrame:
        return self.read("title_blurbs", schemas.TITLE_BLURBS)

    def sentiment_phrases(self) -> DataFrame:
        return self.read("sentiment_phrases", schemas.SENTIMENT_LEXICON)

    def emoji_meanings(self) -> DataFrame:
        return self.read("emoji_meanings", schemas.EMOJI_MEANINGS)

    def start_centres(self) -> DataFrame:
        return self.read("start_centres", schemas.CENTRES)

    def explorer_requests(self) -> DataFrame:
        return self.read("explorer_requests", schemas.EXPLORER_REQUESTS)

    def embeddings(self) -> DataFrame:
        return self.read("embeddings")
