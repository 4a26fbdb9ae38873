"""Compute bridge pair counts and best matches without enumerating every pair.

Movies in a catalog are duplicates if each has exactly one title and year entry and those entries are equal. Duplicates
have the same matches, so only one representative per group, the movie with the smallest id, is linked. A title shared
by many movies then produces one link per pair of years rather than per pair of movies.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.operators.joins import join_lookup
from reelkit.operators.linkage import (
    FALLBACK,
    PAIR_KEYS,
    STRICT,
    bridge_tier,
    deduplicate_matches,
    link_entries,
    ml_entries,
    nf_entries,
)
from reelkit.session import run_in_parallel
from reelkit.sources.scratch import materialize

_DUPLICATE_COUNT_COLUMNS = {"nf_movie_id": "nf_twins", "movie_id": "ml_twins"}


@dataclass(frozen=True)
class CompactBridge:
    """A compact representation of the bridge, backed by materialized tables.

    ``links`` holds the bridge rows between representatives, with their group sizes in ``nf_twins`` and ``ml_twins``.
    ``members`` holds one table per id column, mapping each movie to its representative (``stand_in``).
    """

    links: DataFrame
    members: dict[str, DataFrame]

    @classmethod
    def of(cls, nf_titles: DataFrame, ml_movies: DataFrame) -> CompactBridge:
        """Build a compact bridge by linking the representatives of the two catalogs."""
        catalogs = zip((nf_entries(nf_titles), ml_entries(ml_movies)), PAIR_KEYS)
        entries = dict(
            zip(
                PAIR_KEYS,
                run_in_parallel(
                    nf_titles.sparkSession,
                    (partial(_with_representatives, *catalog) for catalog in catalogs),
                ),
            )
        )
        nf_representatives, ml_representatives = (
            df.filter(f"{key} = stand_in").drop("stand_in")
            for key, df in entries.items()
        )
        links = materialize(
            deduplicate_matches(
                link_entries(nf_representatives, ml_representatives, "nf_movie_id"),
                *_DUPLICATE_COUNT_COLUMNS.values(),
            )
        )
        return cls(
            links,
            {key: df.select(key, "stand_in").distinct() for key, df in entries.items()},
        )

    def pair_counts(self, key: str) -> DataFrame:
        """Return ``(key, n_pairs)`` for each bridged movie in the catalog whose id column is ``key``."""
        [match_count_column] = (
            column
            for other_key, column in _DUPLICATE_COUNT_COLUMNS.items()
            if other_key != key
        )
        return self._for_every_twin(
            self.links.groupBy(key).agg(F.sum(match_count_column).alias("n_pairs")), key
        )

    def best_matches(self) -> DataFrame:
        """Return the ML match with the closest release year for each NF movie, along with the candidate count."""
        year_gap = F.abs(F.col("nf_release_year").cast("bigint") - F.col("ml_year"))
        sort_key = F.struct(
            year_gap.isNull().alias("undated"), year_gap.alias("year_gap"), "movie_id"
        )
        matches = (
            self.links.groupBy("nf_movie_id")
            .agg(F.min(sort_key).alias("best"), F.sum("ml_twins").alias("n_candidates"))
            .select(
                "nf_movie_id",
                "best.movie_id",
                "best.year_gap",
                F.when(F.col("best.year_gap") == 0, STRICT)
                .otherwise(FALLBACK)
                .alias("tier"),
                "n_candidates",
            )
        )
        return self._for_every_twin(matches, "nf_movie_id")

    def _for_every_twin(self, results: DataFrame, key: str) -> DataFrame:
        representative_results = results.withColumnRenamed(key, "stand_in")
        return join_lookup(
            self.members[key], representative_results, "stand_in"
        ).select(results.columns)


def bridge_counts(nf_titles: DataFrame, ml_movies: DataFrame) -> DataFrame:
    """Return a single row with both catalogs' row counts and the total and per-tier pair counts."""
    pair_counts = CompactBridge.of(nf_titles, ml_movies).links.select(
        bridge_tier(), F.expr("nf_twins * ml_twins")
    )
    counts = (
        nf_titles.selectExpr("'nf' AS kind", "1L AS n")
        .union(ml_movies.selectExpr("'ml'", "1L"))
        .union(pair_counts)
    )
    kinds_by_metric = {
        "nf_titles": ["nf"],
        "ml_titles": ["ml"],
        "bridged_pairs": [STRICT, FALLBACK],
        "strict_pairs": [STRICT],
        "fallback_pairs": [FALLBACK],
    }
    return counts.agg(
        *(
            F.zeroifnull(F.sum(F.when(counts.kind.isin(kinds), counts.n))).alias(name)
            for name, kinds in kinds_by_metric.items()
        )
    )


def _with_representatives(entries: DataFrame, key: str) -> DataFrame:
    """Materialize entries with their representative and group size. A movie with multiple entries forms its own group."""
    entries = materialize(entries)
    group_key = F.expr(
        f"if(count(*) = 1, min(concat_ws(':', title_key, year)), '#' || {key}) AS listing"
    )
    movies = materialize(entries.groupBy(key).agg(group_key))
    duplicate_groups = movies.groupBy("listing").agg(
        F.min(key).alias("stand_in"), F.count("*").alias(_DUPLICATE_COUNT_COLUMNS[key])
    )
    return materialize(
        join_lookup(
            entries,
            join_lookup(movies, duplicate_groups, "listing").drop("listing"),
            key,
        )
    )
