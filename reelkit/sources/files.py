"""Readers for the raw exports: CSV with a header, legacy title lists and block-structured rating files."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit import schemas
from reelkit.functions.parsing import to_integer, to_number
from reelkit.session import default_settings
from reelkit.sources import filesystem, headed_csv
from reelkit.sources.headed_csv import CSV_QUOTING, CsvSpec
from reelkit.sources.lexicons import read_word_list

LEGACY_ENCODING = "ISO-8859-1"

Patterns = str | Sequence[str]


def _root_and_subfolder_patterns(pattern: str) -> tuple[str, str]:
    return pattern, f"*/{pattern}"


@dataclass(frozen=True)
class FileLayout:
    """Glob patterns for each export, absolute or relative to an input directory. The first matching pattern is used."""

    ml_ratings: Patterns = _root_and_subfolder_patterns("ratings*.csv")
    ml_movies: Patterns = _root_and_subfolder_patterns("movies*.csv")
    ml_tags: Patterns = _root_and_subfolder_patterns("tags*.csv")
    nf_titles_csv: Patterns = (
        *_root_and_subfolder_patterns("movie_titles*.csv"),
        "nf/*titles*.csv",
    )
    nf_titles_text: Patterns = (
        *_root_and_subfolder_patterns("movie_titles*.txt"),
        "nf/*titles*.txt",
    )
    nf_ratings: Patterns = (
        *_root_and_subfolder_patterns("combined_data_*.txt"),
        "nf/rating_blocks*.txt",
    )
    title_metadata: Patterns = ("metadata/*.csv", "*metadata*.csv")
    # The pattern's extension determines the format: CSV, Parquet, or a .txt or .tsv word list.
    sentiment_lexicon: Patterns = ("lexicon/*.csv", "*lexicon*.csv", "*lexicon*.txt")
    # CSV multiLine option per export; multiline files are not splittable. Unlisted exports are scanned to detect it.
    span_lines: Mapping[str, bool] = field(default_factory=dict)
    # Line separator. By default it is inferred from the first line break, which can be wrong inside a quoted title.
    nf_titles_line_end: str | None = None
    # Custom metadata column names, in order: id, type, title, description, categories and year.
    title_metadata_columns: Sequence[str] | None = None


def read_metadata_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read a title metadata export. Non-numeric IDs are hashed, and IDs are generated if the column is missing."""
    spec = headed_csv.TITLE_METADATA
    if columns:
        spec = CsvSpec(
            {name: [alias] for name, alias in zip(spec.headings, columns, strict=True)}
        )
    df = spec.read(spark, path, multi_line)
    item_id = F.monotonically_increasing_id()
    if "item_id" in df.columns:
        item_id = F.coalesce(
            to_integer("item_id"), F.when(df.item_id.isNotNull(), F.xxhash64("item_id"))
        )
    return df.select(item_id.alias("item_id"), *schemas.TITLE_FIELDS)


def read_titles_csv(
    spark: SparkSession,
    path: str,
    encoding: str = LEGACY_ENCODING,
    line_end: str | None = None,
) -> DataFrame:
    """Read the first three fields of each non-blank record in a headerless, quoted title CSV."""
    # The corrupt record column holds the raw text of records without exactly three fields; use it to detect blanks.
    records_df = (
        spark.read.schema(f"{schemas.NF_TITLE_FIELDS}, irregular string")
        .options(
            **CSV_QUOTING,
            multiLine=True,
            encoding=encoding,
            columnNameOfCorruptRecord="irregular",
        )
        .csv(path, lineSep=line_end)
    )
    is_blank = F.col("irregular").rlike(r"\A\s*\z") & F.col("nf_movie_id").isNotNull()
    return records_df.filter(~is_blank.eqNullSafe(True)).drop("irregular")


def read_titles_text(
    spark: SparkSession, path: str, encoding: str = LEGACY_ENCODING
) -> DataFrame:
    """Read an unquoted title list and decode each line into ``raw_line``."""
    return spark.read.text(path).select(
        F.decode(F.col("value").cast("binary"), encoding).alias("raw_line")
    )


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return each line of a text scan with its source file path and split offset."""
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("chunk"),
        F.col("value").alias("raw_line"),
    )


def with_scan_position(lines_df: DataFrame) -> DataFrame:
    """Add a ``position`` column that orders lines within a split. Must be called before any shuffle."""
    return lines_df.withColumn("position", F.monotonically_increasing_id())


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files in parallel as ``(file_name, chunk, position, raw_line)``, which sorts into file order.

    Each chunk is an input split, so jobs that scan the result more than once should run under ``stable_splits``.
    """
    return with_scan_position(
        with_file_metadata(spark.read.text(path, recursiveFileLookup=True))
    )


def stable_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep input split boundaries consistent across scans inside the block, even if the executor count changes."""
    return default_settings(
        spark,
        {"spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)},
    )


def read_first_available(*readers: Callable[[], DataFrame]) -> DataFrame:
    """Return the result of the first reader whose files exist. Errors other than ``FileNotFoundError`` propagate."""
    error_messages = []
    for reader in readers:
        try:
            return reader()
        except FileNotFoundError as error:
            error_messages.append(str(error))
    raise FileNotFoundError("; ".join(error_messages))


class RawFiles:
    """``Inputs`` backed by raw files. Each input is read from the first directory in ``folders`` that contains it."""

    def __init__(
        self,
        spark: SparkSession,
        folders: str | Sequence[str],
        layout: FileLayout | None = None,
    ) -> None:
        self.spark = spark
        self.folders = [folders] if isinstance(folders, str) else list(folders)
        self.layout = layout or FileLayout()

    def ml_ratings(self) -> DataFrame:
        return self._read_csv(headed_csv.ML_RATINGS, "ml_ratings")

    def ml_movies(self) -> DataFrame:
        return self._read_csv(headed_csv.ML_MOVIES, "ml_movies")

    def ml_tags(self) -> DataFrame:
        return self._read_csv(headed_csv.ML_TAGS, "ml_tags")

    def nf_title_fields(self) -> DataFrame:
        path = self._locate(self.layout.nf_titles_csv)
        return read_titles_csv(
            self.spark, path, line_end=self.layout.nf_titles_line_end
        )

    def nf_title_lines(self) -> DataFrame:
        return read_titles_text(self.spark, self._locate(self.layout.nf_titles_text))

    def nf_rating_lines(self) -> DataFrame:
        return read_ordered_lines(self.spark, self._locate(self.layout.nf_ratings))

    def has_title_metadata(self) -> bool:
        return any(
            filesystem.exists(self.spark, path)
            for path in self._candidates(self.layout.title_metadata)
        )

    def title_metadata(self) -> DataFrame:
        path = self._locate(self.layout.title_metadata)
        multi_line = self.layout.span_lines.get("title_metadata")
        return read_metadata_csv(
            self.spark, path, self.layout.title_metadata_columns, multi_line
        )

    def sentiment_lexicon(self) -> DataFrame:
        path = self._locate(self.layout.sentiment_lexicon)
        if path.endswith(".parquet"):
            return self.spark.read.schema(schemas.SENTIMENT_LEXICON).parquet(path)
        if path.endswith((".txt", ".tsv")):
            return read_word_list(self.spark, path)
        df = self._read_csv(headed_csv.SENTIMENT_LEXICON, "sentiment_lexicon")
        return df.withColumn("valence", to_number("valence"))

    def _read_csv(self, spec: CsvSpec, name: str) -> DataFrame:
        return spec.read(
            self.spark,
            self._locate(getattr(self.layout, name)),
            self.layout.span_lines.get(name),
        )

    def _candidates(self, patterns: Patterns) -> list[str]:
        return [
            (
                pattern
                if pattern.startswith("/") or ":/" in pattern
                else f"{input_dir.rstrip('/')}/{pattern}"
            )
            for input_dir in self.folders
            for pattern in ([patterns] if isinstance(patterns, str) else patterns)
        ]

    def _locate(self, patterns: Patterns) -> str:
        candidates = self._candidates(patterns)
        for path in candidates:
            if filesystem.exists(self.spark, path):
                return path
        raise FileNotFoundError(f"No file matches {' or '.join(candidates)}")
