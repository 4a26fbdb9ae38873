"""Cast the raw exports to typed columns. Unparseable values become null and their rows are kept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.functions.categories import split_genres
from reelkit.functions.parsing import empty_to_null, repair_epoch, to_integer, to_number
from reelkit.operators.frames import drop_null_rows

# Parser for each numeric field. Field profiling uses the same parsers.
RATING_PARSERS = {
    "user_id": to_integer,
    "movie_id": to_integer,
    "rating": to_number,
    "epoch_s": to_integer,
}
MOVIE_PARSERS = {"movie_id": to_integer}
TAG_PARSERS = {"user_id": to_integer, "movie_id": to_integer, "epoch_s": repair_epoch}


def curate_ratings(raw: DataFrame) -> DataFrame:
    """Parse ML ratings into ``(user_id, movie_id, rating, epoch_s)``."""
    return raw.select(
        *(parser(name).alias(name) for name, parser in RATING_PARSERS.items())
    )


def curate_movies(raw: DataFrame) -> DataFrame:
    """Parse ML movies into ``(movie_id, title, genres, genres_array)``."""
    return raw.select(
        *(parser(name).alias(name) for name, parser in MOVIE_PARSERS.items()),
        empty_to_null("title").alias("title"),
        empty_to_null("genres").alias("genres"),
        split_genres("genres").alias("genres_array"),
    )


def curate_tags(raw: DataFrame) -> DataFrame:
    """Parse ML tags into ``(user_id, movie_id, tag, epoch_s)``, repairing corrupted timestamps."""
    typed = raw.withColumns(
        {name: parser(name) for name, parser in TAG_PARSERS.items()}
    )
    return typed.select(
        "user_id", "movie_id", empty_to_null("tag").alias("tag"), "epoch_s"
    )


def curate_titles(raw: DataFrame) -> DataFrame:
    """Parse NF titles from the three string columns of the CSV export."""
    return raw.select(
        to_integer("nf_movie_id").alias("nf_movie_id"),
        to_integer("nf_release_year", "int").alias("nf_release_year"),
        empty_to_null("nf_title_raw").alias("nf_title_raw"),
    ).withColumn("nf_title", F.trim("nf_title_raw"))


def parse_title_lines(lines: DataFrame) -> DataFrame:
    """Parse NF titles from unquoted ``id,year,title`` lines, where the title is the rest of the line.

    Lines with fewer than three fields or no valid id are dropped: they are continuations of multiline titles.
    """
    parsed = lines.selectExpr("split(raw_line, ',', 3) AS pieces").select(
        to_integer("get(pieces, 0)").alias("nf_movie_id"),
        F.expr(
            r"if(get(pieces, 1) RLIKE r'\A[0-9]+\z', try_cast(pieces[1] AS int), NULL) AS nf_release_year"
        ),
        F.expr("get(pieces, 2) AS nf_title_raw"),
    )
    return drop_null_rows(parsed, ["nf_movie_id", "nf_title_raw"]).withColumn(
        "nf_title", F.trim("nf_title_raw")
    )
