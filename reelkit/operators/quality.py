"""Data quality checks that surface what ingestion would silently drop: field profiling and rating validation."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.functions.times import date_to_timestamp, epoch_to_timestamp
from reelkit.operators.blocks import assign_movie_ids
from reelkit.operators.curate import RATING_PARSERS
from reelkit.operators.frames import prevent_filter_pushdown
from reelkit.operators.ratings import HIGHEST_RATING, LOWEST_RATING, ML, NF


def profile_fields(
    raw: DataFrame, table_name: str, parsers: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Count the missing, unparseable and parseable values of each field in a single scan."""

    def profile_field(name: str) -> Column:
        n_present = F.count_if(F.col(name) != "")
        n_parsed = F.count(parsers[name](name))
        return F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("field_name"),
            F.count("*").alias("n_rows"),
            (F.count("*") - n_present).alias("n_missing"),
            (n_present - n_parsed).alias("n_unreadable"),
            n_parsed.alias("n_readable"),
        )

    return raw.agg(F.array(*map(profile_field, parsers)).alias("fields")).select(
        F.inline("fields")
    )


def validate_ratings(raw_ml_ratings: DataFrame, nf_lines: DataFrame) -> DataFrame:
    """Parse the ratings from both sources and add a rejection ``reason``, which is null for valid rows.

    ``source_movie_id`` is the movie's id in the rating's own source. Rejected rows keep their raw text,
    and rejected NF rows also keep their file name and line number.
    """
    ml = raw_ml_ratings.select(
        *(parse(name).alias(name) for name, parse in RATING_PARSERS.items()),
        F.array_join(F.array(*RATING_PARSERS), ",", "").alias("raw_text"),
    ).select(
        F.lit(ML).alias("source"),
        "user_id",
        F.col("movie_id").alias("source_movie_id"),
        "rating",
        epoch_to_timestamp("epoch_s").alias("event_ts"),
        "raw_text",
    )
    nf = assign_movie_ids(nf_lines).select(
        F.lit(NF).alias("source"),
        "user_id",
        F.col("nf_movie_id").alias("source_movie_id"),
        F.col("rating").cast("double"),
        date_to_timestamp("rated_on").alias("event_ts"),
        F.col("raw_line").alias("raw_text"),
        "file_name",
        F.col("position").alias("line_no"),
    )
    reason = (
        F.when(F.isnull("source_movie_id"), "movie")
        .when(F.isnull("user_id"), "user")
        .when(
            ~F.col("rating").between(LOWEST_RATING, HIGHEST_RATING).eqNullSafe(True),
            "rating",
        )
        .when(F.isnull("event_ts"), "time")
    )
    validated = (
        prevent_filter_pushdown(ml)
        .unionByName(prevent_filter_pushdown(nf), allowMissingColumns=True)
        .withColumn("reason", reason)
    )
    provenance_columns = ("raw_text", "file_name", "line_no")
    return validated.withColumns(
        {
            name: F.when(F.col("reason").isNotNull(), F.col(name))
            for name in provenance_columns
        }
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the parsed ratings that passed validation."""
    return validated.filter("reason IS NULL").select(
        "source", "user_id", "source_movie_id", "rating", "event_ts"
    )


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the ratings that failed validation, in their raw form."""
    return validated.filter("reason IS NOT NULL").select(
        "source", "reason", "raw_text", "file_name", "line_no"
    )
