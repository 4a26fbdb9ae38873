"""Tests for warehouse and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reelkit.sources import scratch
from reelkit.sources import warehouse as warehouse_module
from reelkit.sources.warehouse import Table, Warehouse
from tests.support import create_df, collect_sorted_rows

TABLE = Table("things", keys=("key",))
ROWS = "key int, value string"
CHANGES = "key int, value string, _deleted boolean"


def test_replace_writes_plain_parquet_and_discards_previous_merges(spark, warehouse):
    warehouse.replace(TABLE, create_df(spark, ROWS, (1, "old")))
    warehouse.merge(TABLE, create_df(spark, ROWS, (2, "merged")))
    warehouse.replace(TABLE, create_df(spark, ROWS, (3, "new")))
    assert (
        collect_sorted_rows(warehouse.read(TABLE))
        == collect_sorted_rows(spark.read.parquet(warehouse.path(TABLE)))
        == [(3, "new")]
    )


def test_merge_applies_upserts_and_deletes_across_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "COMPACT_AFTER", 2)
    warehouse.merge(
        TABLE,
        create_df(
            spark,
            CHANGES,
            (1, "a", False),
            (2, "b", False),
            (3, "c", False),
            (9, None, True),
        ),
    )
    warehouse.merge(
        TABLE,
        create_df(spark, CHANGES, (1, None, True), (2, "B", False), (4, "d", False)),
    )
    warehouse.merge(
        TABLE, create_df(spark, CHANGES, (1, "back", False), (4, None, True))
    )
    assert all("-full" in path for path in warehouse.read(TABLE).inputFiles())
    warehouse.merge(TABLE, create_df(spark, "value string, key int", (None, 3)))
    reopened = Warehouse(spark, warehouse.root)
    assert collect_sorted_rows(reopened.read(TABLE)) == [
        (1, "back"),
        (2, "B"),
        (3, None),
    ]
    assert collect_sorted_rows(reopened.read(TABLE, version=1)) == [
        (2, "B"),
        (3, "c"),
        (4, "d"),
    ]


def test_compaction_rewrites_only_changed_buckets_and_drops_empty_buckets(
    spark, warehouse, monkeypatch, set_conf
):
    monkeypatch.setattr(warehouse_module, "COMPACT_AFTER", 2)
    table = Table("bucketed", keys=("key",), bucketed_by=("key",))
    initial_df = spark.range(100).selectExpr("int(id) AS key", "'old' AS value")
    warehouse.replace(table, initial_df)
    warehouse.merge(
        table,
        initial_df.filter(warehouse.bucket(table) == 0).withColumn(
            "_deleted", F.lit(True)
        ),
    )
    warehouse.merge(
        table,
        initial_df.filter(warehouse.bucket(table) == 1).withColumn(
            "value", F.lit("new")
        ),
    )
    set_conf("spark.sql.shuffle.partitions", 3)
    reopened = Warehouse(spark, warehouse.root)
    stored_df = reopened.read(table)
    assert sum("00000002-full" in path for path in stored_df.inputFiles()) == 1
    value_by_bucket = dict(
        stored_df.select(reopened.bucket(table), "value").distinct().collect()
    )
    assert value_by_bucket == {1: "new"} | dict.fromkeys(range(2, 8), "old")
    assert reopened.read(table, buckets=[0]).isEmpty() and collect_sorted_rows(
        reopened.read(table, version=0)
    ) == collect_sorted_rows(initial_df)


def test_job_deletes_only_its_own_superseded_merges(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "COMPACT_AFTER", 1)
    table = Table("bucketed", keys=("key",), bucketed_by=("key",))
    initial_df = spark.range(100).selectExpr("int(id) AS key", "'old' AS value")
    Warehouse(spark, warehouse.root).merge(table, initial_df)
    warehouse.merge(
        table,
        initial_df.filter(warehouse.bucket(table) == 0).withColumn(
            "_deleted", F.lit(True)
        ),
    )
    remaining_df = initial_df.filter(warehouse.bucket(table) > 0)
    for value in "abc":
        warehouse.merge(table, remaining_df.withColumn("value", F.lit(value)))
    retained_dirs = sorted(
        path.name.removeprefix("0000000")
        for path in Path(warehouse.path(table), "_merges").iterdir()
    )
    assert retained_dirs == ["0-full", "1-changes", "3-full", "4-changes", "4-full"]
    reopened = Warehouse(spark, warehouse.root)
    for version, value in ((3, "b"), (None, "c")):
        assert collect_sorted_rows(
            reopened.read(table, version)
        ) == collect_sorted_rows(remaining_df.withColumn("value", F.lit(value)))
    with pytest.raises(ValueError, match="discarded"):
        reopened.read(table, version=2)


def test_append_is_idempotent_and_incomplete_batches_are_not_read(spark, warehouse):
    table = Table("log", appended=True)
    for batch_id in (0, 0, 1):
        warehouse.append(table, create_df(spark, ROWS, (batch_id, "a")), batch_id)
    Path(warehouse.path(table), "batch=1", "_SUCCESS").unlink()
    assert collect_sorted_rows(warehouse.read(table)) == [(0, "a")]
    warehouse.append(table, create_df(spark, ROWS, (1, "a")), 1)
    assert collect_sorted_rows(warehouse.read(table)) == [(0, "a"), (1, "a")]


def test_failed_merge_leaves_table_readable(spark, warehouse):
    warehouse.replace(TABLE, create_df(spark, ROWS, (1, "a")))
    with pytest.raises(Exception, match="lost"):
        warehouse.merge(
            TABLE,
            spark.range(1).select(
                F.lit(1).alias("key"),
                F.raise_error("lost").cast("string").alias("value"),
            ),
        )
    assert collect_sorted_rows(warehouse.read(TABLE)) == [(1, "a")]
    warehouse.merge(TABLE, create_df(spark, ROWS, (1, "b")))
    assert collect_sorted_rows(warehouse.read(TABLE)) == [(1, "b")]


def test_read_raises_on_partially_written_table(spark, warehouse):
    warehouse.replace(TABLE, create_df(spark, ROWS, (1, "a")))
    Path(warehouse.path(TABLE), "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError, match="half-written"):
        warehouse.read(TABLE)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_files = [
            file
            for df in scratch.materialize_all(spark.range(3), spark.range(4))
            for file in df.inputFiles()
        ]
    assert scoped_files and all(
        spark.conf.get(scratch.CHECKPOINT_SETTING) in file for file in scoped_files
    )
    assert not any(Path(file.removeprefix("file:")).exists() for file in scoped_files)
    assert outer_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.shared_folder(session)
