"""Intermediate tables, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table cuts lineage, outlives any executor and tells the planner its true size.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reelkit.session import run_in_parallel, bind_to_session, create_isolated_session
from reelkit.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_RUN_FOLDER = f"reelkit-{uuid4().hex}"
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path, cleaned up when the enclosing scratch scope or the run ends."""
    return f"{_scope.get() or _run_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and return a DataFrame that reads it back."""
    path = scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_in_parallel(
        dfs[0].sparkSession, (partial(materialize, df) for df in dfs)
    )


def materialize_split(
    df: DataFrame, partition_col: str, values: Sequence[str]
) -> list[DataFrame]:
    """Materialize ``df`` once, partitioned by ``partition_col``, and return a partition-pruned scan per value."""
    spark = df.sparkSession
    path = scratch_path(df.sparkSession, "table")
    # Allow more concurrent writers than partition values, so tasks skip the sort before writing.
    session = create_isolated_session(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(len(values) + 1)}
    )
    bind_to_session(df.filter(df[partition_col].isin(*values)), session).write.parquet(
        path, partitionBy=partition_col
    )
    materialized_df = spark.read.schema(df.schema).parquet(path)
    return [
        materialized_df.filter(materialized_df[partition_col] == value).drop(
            partition_col
        )
        for value in values
    ]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables created inside the block. Results must be persisted elsewhere."""
    scope_dir = scratch_path(spark, "scope")
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        fs, path = filesystem.resolve_path(spark, scope_dir)
        fs.delete(path, True)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to the temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def _run_folder(spark: SparkSession) -> str:
    run_dir = f"{shared_folder(spark)}/{_RUN_FOLDER}"
    fs, path = filesystem.resolve_path(spark, run_dir)
    if not fs.exists(path):
        fs.mkdirs(path)
        fs.deleteOnExit(path)
    return run_dir
