"""Size-aware helpers for broadcasting, repartitioning, materializing and collecting DataFrames."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from reelkit.functions.expressions import constant_expr
from reelkit.sources.scratch import materialize

_TARGET_TASK_BYTES = 32 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: file sizes for a scan, and the product of both sides for a join.

    The estimate ignores the rows added by an explode, so materialize exploded data before relying on it.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Whether ``df`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def requires_shuffle(df: DataFrame) -> bool:
    """Return whether the physical plan of ``df`` contains a shuffle."""
    return bool(
        re.search(r"\bExchange ", df._jdf.queryExecution().executedPlan().toString())
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def materialize_if_needed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse, unless it is small enough that recomputing it is cheaper."""
    return df if is_broadcastable(df) else materialize(df)


def ensure_parallelism(df: DataFrame, min_task_bytes: int = 64 << 10) -> DataFrame:
    """Repartition a small input so that expensive per-row work uses more of the cluster's cores.

    A large input already has enough splits and is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    num_partitions = min(num_cores, size_bytes // min_task_bytes)
    if size_bytes >= num_cores * _TARGET_TASK_BYTES or num_partitions <= max(
        len(df.inputFiles()), 1
    ):
        return df
    return df.repartition(num_partitions)


def prevent_filter_pushdown(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Block predicate pushdown on ``columns`` (all by default), leaving the rows unchanged.

    Spark would otherwise push each filter below the projection, duplicating every
    expensive expression that the filter references.
    """
    all_cols = [f"`{name}`" for name in df.columns]
    barrier_cols = [f"`{name}`" for name in columns] if columns else all_cols
    other_cols = [name for name in all_cols if name not in barrier_cols]
    return df.selectExpr(
        *other_cols, f"inline(array(struct({', '.join(barrier_cols)})))"
    ).selectExpr(*all_cols)


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``, without evaluating those columns twice."""
    return prevent_filter_pushdown(df, columns).filter(
        " AND ".join(f"`{name}` IS NOT NULL" for name in columns)
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result to the driver, raising ``ValueError`` if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}")
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from in-memory rows, such as a model or a report."""
    return spark.range(1, numPartitions=1).selectExpr(
        f"inline({constant_expr(list(rows), f'array<struct<{schema}>>')})"
    )
