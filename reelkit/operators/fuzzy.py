"""Find all title pairs within an edit distance of two, using blocking keys to avoid a cross join.

Each title is split into segments. Two edits affect at most two segments, so a matching title shares all the others,
which form the join key. When many titles on both sides share a key, such as the episodes of a long series, the
two edited segments are split again. The number of keys per title is bounded regardless of title length.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.operators.joins import Salting, join_lookup
from reelkit.operators.linkage import (
    PAIR_KEYS,
    ml_entries,
    nf_entries,
    find_unmatched_titles,
)
from reelkit.session import shuffle_partitions
from reelkit.sources.scratch import materialize, materialize_all

MAX_EDITS = 2
MIN_LENGTH = 10
SEGMENTS = 5
LEVELS = 3
# With up to this many candidates per title, direct comparison is cheaper than another level of blocking.
MAX_BLOCK_SIZE = 128

# Possible length changes of the two edited segments after two edits, as (first, second).
_LENGTH_CHANGES = [(first, second) for first in (-1, 0, 1) for second in (-1, 0, 1)]
_ENTRY_COLUMNS = ("year", "title_key", "is_probe")


def fuzzy_title_matches(
    nf_titles: DataFrame, ml_movies: DataFrame, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return ``(nf_movie_id, movie_id, edit_distance)`` for unmatched NF movies and ML movies of the same year.

    Short titles are excluded because allowing two edits would produce too many false matches.
    """
    is_eligible = F.col("year").isNotNull() & (F.length("title_key") >= min_length)
    nf_df, ml_df = materialize_all(
        nf_entries(find_unmatched_titles(nf_titles, ml_movies))
        .filter(is_eligible)
        .drop("nf_title"),
        ml_entries(ml_movies).filter(is_eligible).drop("title"),
    )
    matched_movies = join_lookup(
        ml_df, materialize(match_by_edit_distance(nf_df, ml_df)), ["year", "title_key"]
    )
    pairs = join_lookup(
        nf_df.withColumnRenamed("title_key", "probe_key"),
        matched_movies,
        ["year", "probe_key"],
    )
    return pairs.groupBy(*PAIR_KEYS).agg(F.min("edit_distance").alias("edit_distance"))


def match_by_edit_distance(
    probes: DataFrame, targets: DataFrame, max_block_size: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Return ``(year, probe_key, title_key, edit_distance)`` for all same-year pairs within two edits.

    Titles must be ASCII. For each blocking key, the larger side is salted and the smaller side is replicated.
    """
    keys = build_blocking_keys(probes, targets, max_block_size)
    large_side = keys.filter("is_probe = mostly_probes")
    small_side = keys.filter("is_probe <> mostly_probes").selectExpr(
        "key", "year", "title_key AS other"
    )
    salting = Salting.measure(large_side, ["key", "year"])
    distance = F.levenshtein("title_key", "other", MAX_EDITS)
    matches = (
        salting.scatter(large_side)
        .join(salting.replicate(small_side), salting.join_keys)
        .filter(distance >= 0)
    )
    key_cols = F.expr("if(is_probe, title_key, other) AS probe_key"), F.expr(
        "if(is_probe, other, title_key) AS title_key"
    )
    return matches.select("year", *key_cols, distance.alias("edit_distance")).distinct()


def build_blocking_keys(
    probes: DataFrame, targets: DataFrame, max_block_size: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Materialize ``(key, year, title_key, is_probe, mostly_probes)``; every pair within two edits shares a key."""
    entries = probes.selectExpr("year", "title_key", "true AS is_probe")
    entries = entries.union(targets.selectExpr("year", "title_key", "false")).distinct()
    entries = entries.selectExpr("*", "xxhash64(year) AS key", "title_key AS rest")
    small_blocks = []
    for level in range(1, LEVELS + 1):
        keys = _segment_keys(entries)
        # Size estimates ignore the rows added by exploding keys, so materialize anything that might be broadcast.
        block_sizes = keys.groupBy("key").agg(
            F.count_if("is_probe").alias("probes"), F.count("*").alias("entries")
        )
        shared_keys = block_sizes.filter("probes > 0 AND probes < entries").selectExpr(
            "key",
            "2 * probes > entries AS mostly_probes",
            "least(probes, entries - probes) AS partners",
        )
        keys = materialize(join_lookup(keys, materialize(shared_keys), "key"))
        oversized_blocks = keys.filter(F.col("partners") > max_block_size)
        if level == LEVELS or oversized_blocks.isEmpty():
            break
        small_blocks.append(keys.filter(F.col("partners") <= max_block_size))
        entries = _strip_common_affixes(oversized_blocks)
    return reduce(DataFrame.union, small_blocks, keys).select(
        "key", *_ENTRY_COLUMNS, "mostly_probes"
    )


def _segment_keys(entries: DataFrame) -> DataFrame:
    """For each pair of segments in ``rest``, hash the others into ``key`` and keep the pair as the new ``rest``.

    Segment boundaries are defined by the target, so probes also enumerate every possible change in segment length.
    """

    def build_variants_sql(length_changes: list[tuple[int, int]]) -> str:
        # ``shift`` offsets any segments between the two edited ones, and ``growth`` offsets those after them.
        variants = {
            (
                first,
                second,
                first_delta if second > first + 1 else 0,
                first_delta + second_delta,
            )
            for first, second in combinations(range(SEGMENTS), 2)
            for first_delta, second_delta in length_changes
        }
        return f"array({', '.join(f'struct{variant}' for variant in sorted(variants))})"

    def build_offset_sql(segment: str) -> str:
        return f"int((length(rest) - growth) * ({segment}) div {SEGMENTS})"

    boundaries = {
        "a": build_offset_sql("first"),
        "b": f"{build_offset_sql('first + 1')} + shift",
        "c": f"{build_offset_sql('second')} + shift",
        "d": f"{build_offset_sql('second + 1')} + growth",
    }
    unedited_segments = (
        "left(rest, a), substring(rest, b + 1, c - b), substring(rest, d + 1)"
    )
    # Repartition explicitly, or Spark would coalesce partitions based on their size before the keys are exploded.
    repartitioned = materialize(
        entries.repartition(
            shuffle_partitions(entries.sparkSession), "key", "title_key"
        )
    )
    variants_sql = f"if(is_probe, {build_variants_sql(_LENGTH_CHANGES)}, {build_variants_sql([(0, 0)])})"
    return (
        repartitioned.selectExpr(
            "*", f"inline({variants_sql}) AS (first, second, shift, growth)"
        )
        .withColumns({name: F.expr(boundary) for name, boundary in boundaries.items()})
        .selectExpr(
            *_ENTRY_COLUMNS,
            f"xxhash64(key, length(rest) - growth, first, second, {unedited_segments}) AS key",
            "overlay(substring(rest, a + 1, d - a), '', b - a + 1, c - b) AS rest",
        )
    )


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip the prefix and suffix of ``rest`` shared by all entries with a key. Edit distances are unchanged."""

    def build_prefix_length_sql(low: str, high: str, max_length: str) -> str:
        return f"size(filter(sequence(0, {max_length}), n -> left({low}, n) = left({high}, n))) - 1"

    bounds = entries.groupBy("key").agg(
        F.min("rest").alias("min_forward"),
        F.max("rest").alias("max_forward"),
        F.min(F.reverse("rest")).alias("min_backward"),
        F.max(F.reverse("rest")).alias("max_backward"),
        F.min(F.length("rest")).alias("shortest"),
    )
    affix_lengths = bounds.withColumn(
        "head",
        F.expr(build_prefix_length_sql("min_forward", "max_forward", "shortest")),
    ).selectExpr(
        "key",
        "head",
        f"{build_prefix_length_sql('min_backward', 'max_backward', 'shortest - head')} AS tail",
    )
    trimmed = "substring(rest, head + 1, length(rest) - head - tail) AS rest"
    return join_lookup(entries, affix_lengths, "key").selectExpr(
        *_ENTRY_COLUMNS, "key", trimmed
    )
