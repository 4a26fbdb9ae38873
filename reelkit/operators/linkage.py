"""Record linkage between catalogs, by normalised title and year.

An entry that matches on both title and year (a strict match) gets only those matches. Any other
entry falls back to every ML movie with the same title. Links are therefore many-to-many.

A title that is common on both sides causes a large join fan-out. Only jobs that return pairs enumerate them;
the others use match groups, in which every entry is linked to every movie, or the representatives from ``twins``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.functions.titles import (
    canonical_title,
    relaxed_title,
    extract_trailing_year,
)
from reelkit.operators.frames import prevent_filter_pushdown, ensure_parallelism
from reelkit.operators.joins import join_lookup
from reelkit.sources.scratch import materialize_all

PAIR_KEYS = ["nf_movie_id", "movie_id"]
MATCH_GROUP_KEYS = ["title_key", "year", "tier"]
STRICT, FALLBACK = "strict", "fallback"

_MIN_TASK_BYTES = 512 << 10

TitleKey = Callable[[str], Column]


def nf_entries(nf_titles: DataFrame, key_fn: TitleKey = canonical_title) -> DataFrame:
    """Return the matchable NF entries as ``(nf_movie_id, title_key, year, nf_title)``."""
    return _entries(
        nf_titles, "nf_movie_id", "nf_title", F.col("nf_release_year"), key_fn
    )


def ml_entries(ml_movies: DataFrame, key_fn: TitleKey = canonical_title) -> DataFrame:
    """Return the matchable ML entries as ``(movie_id, title_key, year, title)``."""
    return _entries(
        ml_movies, "movie_id", "title", extract_trailing_year("title"), key_fn
    )


def catalog_entries(catalog: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the matchable catalog entries as ``(item_id, title_key, year, *extra_columns, nf_title)``."""
    return _entries(
        catalog,
        "item_id",
        "nf_title",
        F.col("release_year"),
        canonical_title,
        *extra_columns,
    )


def _entries(
    df: DataFrame,
    id_column: str,
    title_column: str,
    year: Column,
    key_fn: TitleKey,
    *extra_columns: str,
) -> DataFrame:
    """Derive title keys and deduplicate by id, key and year, so that duplicate entries cannot fan out in a join."""
    keyed = ensure_parallelism(df, _MIN_TASK_BYTES).select(
        id_column,
        key_fn(title_column).alias("title_key"),
        year.alias("year"),
        *extra_columns,
        title_column,
    )
    return (
        prevent_filter_pushdown(keyed)
        .filter(f"{id_column} IS NOT NULL AND title_key <> ''")
        .groupBy(id_column, "title_key", "year", *extra_columns)
        .agg(F.min(title_column).alias(title_column))
    )


def match_strict(entries: DataFrame, movies: DataFrame) -> DataFrame:
    """Join entries to movies on title key and non-null year."""
    return join_lookup(entries, movies, ["title_key", "year"]).withColumn(
        "ml_year", F.col("year")
    )


def without_strict_match(
    entries: DataFrame, movies: DataFrame, id_column: str
) -> DataFrame:
    """Return the entries whose id has no strict match under any of its titles."""
    matched_ids = join_lookup(
        entries, movies, ["title_key", "year"], "left_semi"
    ).select(id_column)
    return join_lookup(entries, matched_ids, id_column, "left_anti")


def match_fallback(entries: DataFrame, movies: DataFrame) -> DataFrame:
    """Join entries to movies on title key alone, ignoring the year."""
    return join_lookup(
        entries, movies.withColumnRenamed("year", "ml_year"), "title_key"
    )


def link_entries(entries: DataFrame, movies: DataFrame, id_column: str) -> DataFrame:
    """Return strict and fallback matches, each with its ``tier`` and the ML side's year as ``ml_year``."""
    entries, movies = materialize_all(entries, movies)
    strict = match_strict(entries, movies)
    return union_tiers(
        strict, match_fallback(without_strict_match(entries, movies, id_column), movies)
    )


def union_tiers(strict: DataFrame, fallback: DataFrame) -> DataFrame:
    """Union the strict and fallback rows, labelling each with its ``tier``."""
    return strict.withColumn("tier", F.lit(STRICT)).unionByName(
        fallback.withColumn("tier", F.lit(FALLBACK))
    )


def match_groups(
    entries: DataFrame, movies: DataFrame, id_column: str
) -> tuple[DataFrame, DataFrame]:
    """Key two materialized entry tables so that rows are linked if and only if they share ``MATCH_GROUP_KEYS``."""
    fallback_entries = without_strict_match(entries, movies, id_column)
    placeholder_year = {"year": F.lit(0)}
    return union_tiers(
        entries, fallback_entries.withColumns(placeholder_year)
    ), union_tiers(movies, movies.withColumns(placeholder_year))


def spanning_links(entries: DataFrame, movies: DataFrame, id_column: str) -> DataFrame:
    """Return a subset of the ``(id, movie_id)`` links that preserves the connected components of the full set.

    Both entry tables should be materialized. In each match group, every entry is linked to the minimum
    movie id, and every movie to the minimum entry id.
    """
    entries, movies = match_groups(entries, movies, id_column)

    def link_to_min_id(
        members: DataFrame, others: DataFrame, other_id_column: str
    ) -> DataFrame:
        min_ids = others.groupBy(MATCH_GROUP_KEYS).agg(
            F.min(other_id_column).alias(other_id_column)
        )
        return join_lookup(members, min_ids, MATCH_GROUP_KEYS).select(
            id_column, "movie_id"
        )

    return link_to_min_id(entries, movies, "movie_id").union(
        link_to_min_id(movies, entries, id_column)
    )


def bridge_titles(nf_titles: DataFrame, ml_movies: DataFrame) -> DataFrame:
    """Build the NF-to-ML bridge table: one row per linked pair, with the matched titles and years."""
    return deduplicate_matches(
        link_entries(nf_entries(nf_titles), ml_entries(ml_movies), "nf_movie_id")
    )


def deduplicate_matches(matches: DataFrame, *extra_columns: str) -> DataFrame:
    """Keep one match per pair: the first when ordered by NF title, NF year and ML title.

    ``extra_columns`` are attributes of one of the two movies, and are passed through.
    """
    match_details = F.struct(
        "nf_title",
        F.isnull("year").alias("undated"),
        "year",
        "title",
        "ml_year",
        "title_key",
    )
    return (
        matches.groupBy(*PAIR_KEYS, *extra_columns)
        .agg(F.min(match_details).alias("kept"))
        .selectExpr(
            *PAIR_KEYS,
            "kept.nf_title",
            "kept.year AS nf_release_year",
            "kept.title",
            "kept.ml_year",
            "kept.title_key AS nf_canon",
            *extra_columns,
        )
    )


def bridge_tier() -> Column:
    """Return the match tier of a bridge table row."""
    return F.when(F.col("nf_release_year") == F.col("ml_year"), STRICT).otherwise(
        FALLBACK
    )


def catalog_links(catalog: DataFrame, ml_movies: DataFrame) -> DataFrame:
    """Return the ``(item_id, movie_id, tier)`` links used to join moods to ratings and tags."""
    entries = catalog_entries(catalog).drop("nf_title")
    movies = ml_entries(ml_movies).drop("title")
    return (
        link_entries(entries, movies, "item_id")
        .select("item_id", "movie_id", "tier")
        .distinct()
    )


def find_unmatched_titles(nf_titles: DataFrame, ml_movies: DataFrame) -> DataFrame:
    """Return the NF rows whose id is not in the bridge table, meaning it shares no title key with ML."""
    ml_title_keys = ml_entries(ml_movies).select("title_key").distinct()
    matched_ids = join_lookup(
        nf_entries(nf_titles), ml_title_keys, "title_key", "left_semi"
    ).select("nf_movie_id")
    return join_lookup(
        nf_titles.filter("nf_movie_id IS NOT NULL"),
        matched_ids,
        "nf_movie_id",
        "left_anti",
    )


def relaxed_links(nf_titles: DataFrame, ml_movies: DataFrame) -> DataFrame:
    """Link unmatched NF movies using a relaxed title key that ignores accents and trailing articles."""
    entries = nf_entries(
        find_unmatched_titles(nf_titles, ml_movies), relaxed_title
    ).drop("nf_title")
    movies = ml_entries(ml_movies, relaxed_title).drop("title")
    return (
        link_entries(entries, movies, "nf_movie_id")
        .select(*PAIR_KEYS, "tier")
        .distinct()
    )


def unmatched_titles(
    nf_titles: DataFrame,
    ml_movies: DataFrame,
    nf_ratings: DataFrame,
    ml_ratings: DataFrame,
) -> DataFrame:
    """Report the unmatched movies in either catalog, with the reason and the number of ratings lost.

    All inputs are unioned as tagged fact rows, so that a single aggregation computes every count.
    """
    nf, ml = materialize_all(
        nf_entries(nf_titles).drop("nf_title"), ml_entries(ml_movies).drop("title")
    )
    pairs = spanning_links(nf, ml, "nf_movie_id")

    def build_facts(
        source: str, id_column: str, **dfs_by_fact: DataFrame
    ) -> list[DataFrame]:
        return [
            df.selectExpr(
                f"'{source}' AS source", f"{id_column} AS title_id", f"'{fact}' AS fact"
            )
            for fact, df in dfs_by_fact.items()
        ]

    def filter_shared_titles(left: DataFrame, right: DataFrame) -> DataFrame:
        return join_lookup(left, right.select("title_key"), "title_key", "left_semi")

    fact_dfs = [
        *build_facts(
            "nf",
            "nf_movie_id",
            listed=nf_titles,
            keyed=nf,
            shared=filter_shared_titles(nf, ml),
            rated=nf_ratings,
        ),
        *build_facts(
            "ml",
            "movie_id",
            listed=ml_movies,
            keyed=ml,
            shared=filter_shared_titles(ml, nf),
            rated=ml_ratings,
        ),
        pairs.selectExpr(
            "stack(2, 'nf', nf_movie_id, 'bridged', 'ml', movie_id, 'bridged')"
        ),
    ]
    fact_types = ("listed", "keyed", "shared", "rated", "bridged")
    counts = (
        F.expr(f"count_if(fact = '{fact_type}') AS {fact_type}")
        for fact_type in fact_types
    )
    return (
        prevent_filter_pushdown(
            reduce(DataFrame.union, fact_dfs).groupBy("title_id", "source").agg(*counts)
        )
        .filter("title_id IS NOT NULL AND listed > 0 AND bridged = 0")
        .selectExpr(
            "source",
            "title_id",
            "CASE WHEN keyed = 0 THEN 'no_key' WHEN shared = 0 THEN 'no_partner' ELSE 'other_year' END AS reason",
            "rated AS lost_ratings",
        )
    )


def compare_bridges(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two bridge tables, marking each pair as added, removed or kept, with its old and new tier."""
    joined = old.select(*PAIR_KEYS, bridge_tier().alias("old_tier")).join(
        new.select(*PAIR_KEYS, bridge_tier().alias("new_tier")), PAIR_KEYS, "full"
    )
    change_kind = (
        F.when(F.isnull("old_tier"), "added")
        .when(F.isnull("new_tier"), "removed")
        .otherwise("kept")
    )
    return joined.select(
        *PAIR_KEYS, change_kind.alias("change_kind"), "old_tier", "new_tier"
    )
