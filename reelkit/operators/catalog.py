"""Build the movie catalog for scoring: ``(item_id, nf_title, nf_description, categories, release_year)``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.functions.categories import genres_or_default, main_category
from reelkit.functions.expressions import string_literal
from reelkit.functions.parsing import empty_to_null, to_integer
from reelkit.functions.titles import extract_last_year

METADATA_PARSERS = {"release_year": partial(to_integer, data_type="int")}


def catalog_from_metadata(metadata: DataFrame, title_type: str = "movie") -> DataFrame:
    """Build a catalog from the metadata rows that match ``title_type`` and have a non-empty title."""
    return metadata.filter(
        f"lower(title_type) = {string_literal(title_type)} AND title <> ''"
    ).select(
        "item_id",
        F.col("title").alias("nf_title"),
        empty_to_null("description").alias("nf_description"),
        empty_to_null("listed_in").alias("categories"),
        *(parser(name).alias(name) for name, parser in METADATA_PARSERS.items()),
    )


def catalog_from_movies(movies: DataFrame) -> DataFrame:
    """Build a fallback catalog from curated ML movies, generating descriptions from genres and title."""
    categories = genres_or_default("genres")
    return movies.select(
        F.col("movie_id").alias("item_id"),
        F.col("title").alias("nf_title"),
        F.concat_ws(
            " ", F.lit("A movie tagged as"), categories, F.lit("titled"), "title"
        ).alias("nf_description"),
        categories.alias("categories"),
        extract_last_year("title").alias("release_year"),
    )


def filter_dated_titles(catalog: DataFrame) -> DataFrame:
    """Keep titles with a release year. Only these are used for features, clustering and playlists."""
    return catalog.filter("release_year IS NOT NULL")


def with_main_category(catalog: DataFrame) -> DataFrame:
    """Add ``main_cat``."""
    return catalog.withColumn("main_cat", main_category("categories"))
