"""Parse NF rating files, where each block is a movie header ``123:`` followed by ``user,rating,date`` lines.

All operators take ``(file_name, chunk, position, raw_line)`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.functions.parsing import parse_date, to_integer
from reelkit.operators.joins import join_lookup
from reelkit.operators.ordering import forward_fill, number_rows_per_group
from reelkit.sources.scratch import materialize

RATING_COLUMNS = ("nf_movie_id", "user_id", "rating", "rated_on")
_FILE_ORDER = {"group": "file_name", "chunk": "chunk", "order": "position"}


def is_header(line_col: str) -> Column:
    """Return whether a line consists only of digits followed by a colon."""
    return F.expr(rf"endswith({line_col}, ':') AND {line_col} RLIKE r'\A[0-9]+:\z'")


def parse_header_id(line_col: str) -> Column:
    """Parse the movie id from a header. Return null for other lines and for ids that overflow a bigint."""
    return F.when(
        is_header(line_col),
        F.expr(f"try_cast(substring_index({line_col}, ':', 1) AS bigint)"),
    )


def with_rating_fields(lines: DataFrame) -> DataFrame:
    """Add ``user_id``, ``rating`` and ``rated_on``; missing or unparseable fields are null."""
    return lines.selectExpr("*", "split(raw_line, ',', 4) AS pieces").select(
        *lines.columns,
        to_integer("get(pieces, 0)").alias("user_id"),
        to_integer("get(pieces, 1)", "int").alias("rating"),
        parse_date("get(pieces, 2)").alias("rated_on"),
    )


def assign_movie_ids(lines: DataFrame) -> DataFrame:
    """Forward-fill ``nf_movie_id`` from each header, then drop the headers and parse the remaining lines."""
    filled = forward_fill(
        lines.withColumn("nf_movie_id", parse_header_id("raw_line")),
        "nf_movie_id",
        **_FILE_ORDER,
    )
    return with_rating_fields(filled.filter(~is_header("raw_line")))


def parse_block_ratings(lines: DataFrame) -> DataFrame:
    """Parse NF ratings into ``(nf_movie_id, user_id, rating, rated_on)``. Malformed lines are kept, with nulls."""
    # Hash the path to shrink each row: it is several times longer than a rating and only needs to identify the file.
    lines = lines.withColumn("file_name", F.xxhash64("file_name"))
    return assign_movie_ids(lines).select(*RATING_COLUMNS)


def number_lines(lines: DataFrame) -> DataFrame:
    """Convert scan positions to line numbers within each source file."""
    return number_rows_per_group(lines, **_FILE_ORDER)


def audit_blocks(lines: DataFrame, nf_titles: DataFrame) -> DataFrame:
    """Return each block's total and malformed line counts, and flag duplicate or unlisted movie ids.

    Lines before the first header of a file form a block with a null movie id.
    """
    is_header_line = is_header("raw_line")
    marked_lines = lines.withColumn(
        "header_line", F.when(is_header_line, F.col("position"))
    )
    is_malformed = F.expr("user_id IS NULL OR rating IS NULL OR rated_on IS NULL")
    blocks = materialize(
        with_rating_fields(forward_fill(marked_lines, "header_line", **_FILE_ORDER))
        .groupBy("file_name", "header_line")
        .agg(
            F.min("position").alias("start_line"),
            F.max(parse_header_id("raw_line")).alias("nf_movie_id"),
            F.count_if(~is_header_line).alias("n_lines"),
            F.count_if(~is_header_line & is_malformed).alias("n_bad_lines"),
        )
        .drop("header_line")
    )
    movie_refs = blocks.selectExpr("nf_movie_id", "true AS is_block").unionByName(
        nf_titles.selectExpr("nf_movie_id", "false AS is_block")
    )
    movie_flags = movie_refs.groupBy("nf_movie_id").agg(
        (F.count_if("is_block") > 1).alias("is_repeated"),
        (~F.bool_and("is_block")).alias("is_listed"),
    )
    flags = ["is_repeated", "is_listed"]
    return (
        join_lookup(blocks, movie_flags, "nf_movie_id", "left")
        .fillna(False, flags)
        .select(*blocks.columns, *flags)
    )
