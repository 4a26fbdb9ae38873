"""Tests that generic operators stay correct and balanced under data skew, with a third of the rows on one key."""

import pytest
from pyspark.sql import functions as F

from reelkit.operators.frames import collect_bounded
from reelkit.operators.joins import Salting, join_lookup
from reelkit.operators.ordering import top_per_large_group, number_rows
from tests.support import create_df, get_physical_plan, collect_sorted_rows

ROWS = 30_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which a third of the rows are identical and some keys are null."""
    return spark.range(ROWS, numPartitions=12).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 50 > 0 THEN id % 500 END AS key",
        "if(id % 3 = 0, 0, id) AS value",
    )


@pytest.fixture
def lookup(spark):
    return create_df(
        spark,
        "key bigint, name string",
        (1, "hot"),
        (1, "twice"),
        (2, "cold"),
        (None, "null"),
        (-1, "unused"),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, lookup, no_broadcast, how):
    salted_df = join_lookup(facts, lookup, "key", how)
    assert "_slice" in get_physical_plan(
        salted_df
    ) and "Broadcast" not in get_physical_plan(salted_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        facts.join(lookup, "key", how)
    )


def test_salted_join_handles_mismatched_join_key_types(facts, lookup, no_broadcast):
    int_key_lookup_df = lookup.withColumn("key", F.col("key").cast("int"))
    assert (
        join_lookup(facts, int_key_lookup_df, "key").count()
        == facts.join(lookup, "key").count()
    )


def test_skew_detection_does_not_repeat_upstream_shuffle(facts, lookup, no_broadcast):
    joined_df = join_lookup(facts.groupBy("key", "value").count(), lookup, "key")
    assert "HashAggregate" not in get_physical_plan(joined_df)


def test_salting_does_not_cap_number_of_hot_keys(spark, set_conf):
    set_conf("spark.sql.shuffle.partitions", 2_000)
    assert (
        len(
            Salting.measure(
                spark.range(12_000_000).selectExpr("id % 1500 AS key"), ["key"]
            ).hot
        )
        == 1_500
    )


def test_small_lookup_join_avoids_shuffle(facts, lookup):
    assert "hashpartitioning" not in get_physical_plan(
        join_lookup(facts, lookup, "key")
    )


def test_salting_spreads_identical_rows_and_does_not_replicate_cold_keys(facts, lookup):
    salting = Salting.measure(facts, ["key"])
    max_group_size = (
        salting.scatter(facts)
        .groupBy(salting.join_keys)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_group_size < ROWS / 6
    assert salting.replicate(lookup).filter("key = 2").count() == 1


@pytest.mark.parametrize("n", [3, 1_500])
def test_returns_top_n_rows_per_large_group(spark, n):
    df = spark.range(6_000, numPartitions=3).selectExpr("id % 2 AS key", "id")
    top_df = top_per_large_group(df, ["key"], ["id"], n, "place")
    assert "Partial" in get_physical_plan(top_df) or "_heat" in get_physical_plan(
        top_df
    )
    assert collect_sorted_rows(top_df) == [
        (key, key + 2 * i, i + 1) for key in (0, 1) for i in range(n)
    ]


def test_row_numbers_are_consecutive_across_range_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered_df = number_rows(spark.range(5_000), "position", [F.desc("id")])
    assert len(numbered_df.inputFiles()) > 1
    assert collect_sorted_rows(numbered_df) == [
        (value, 4_999 - value) for value in range(5_000)
    ]


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 3 centres"):
        collect_bounded(spark.range(4), 3, "centres")
