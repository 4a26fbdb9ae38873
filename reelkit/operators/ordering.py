"""Order-dependent operators that avoid processing a whole group or table in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from reelkit.functions.expressions import constant_expr
from reelkit.operators.frames import (
    estimated_bytes,
    prevent_filter_pushdown,
    is_broadcastable,
)
from reelkit.sources.scratch import materialize

# Spark stores a row's index within its partition in the low 33 bits of a monotonically increasing id.
_ROW_INDEX_MASK = (1 << 33) - 1
_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_HEATS, _HEATS_ABOVE_BYTES = 256, 64 << 30
# The chunked operators scan their input twice, and would silently return wrong results if the input splits differed.
_SPLIT_MISMATCH_ERROR_SQL = "raise_error('Two scans split the input differently; read files under stable_splits')"


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_column``.

    For small ``n``, each task limits its rows to ``n`` per group before the shuffle, so group size does not matter.
    """
    return df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    ).filter(f"{rank_column} <= {n}")


def top_per_large_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Apply ``top_per_group`` to a low-cardinality key, such as mood, whose groups span every partition.

    If the input is so large that even the per-partition top rows add up to too many, or ``n`` exceeds
    Spark's window group limit threshold, rows are first ranked and filtered within salted groups.
    """
    if (
        n > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING))
        or estimated_bytes(df) > _HEATS_ABOVE_BYTES
    ):
        salted = df.withColumn("_heat", F.spark_partition_id() % _HEATS)
        df = top_per_group(salted, [*group, "_heat"], order, n, rank_column).drop(
            "_heat"
        )
    return top_per_group(df, group, order, n, rank_column)


def number_rows(
    df: DataFrame, index_column: str, order: Sequence[Column | str]
) -> DataFrame:
    """Number all rows from 0 in the given order, using a range sort and per-partition offsets."""
    numbered = df.orderBy(*order).selectExpr(
        "*",
        "spark_partition_id() AS _task",
        f"monotonically_increasing_id() & {_ROW_INDEX_MASK} AS _row",
    )
    # Partition assignment can change between runs, so materialize to keep the counts consistent with the rows.
    numbered = materialize(numbered)
    sizes = dict(numbered.groupBy("_task").count().collect())
    offsets = list(
        accumulate(
            (
                sizes.get(partition_id, 0)
                for partition_id in range(max(sizes, default=0))
            ),
            initial=0,
        )
    )
    return numbered.selectExpr(
        *df.columns,
        f"{constant_expr(offsets, 'array<bigint>')}[_task] + _row AS {index_column}",
    )


def forward_fill(
    df: DataFrame, column: str, group: str, chunk: str, order: str
) -> DataFrame:
    """Replace each null in ``column`` with the last preceding non-null value in the same group.

    Rows are ordered by ``chunk`` and then by ``order``, which must not be null. A first scan reduces each chunk to
    its non-null values and the value carried over from earlier chunks. If that summary is small enough to broadcast,
    rows are filled without a shuffle. Otherwise they are shuffled by chunk, and a seed row holding the carry-over
    value is prepended to each chunk.
    """
    chunks = _summarise_chunks(df, column, group, chunk, order)
    observation = Observation()
    chunks = materialize(
        chunks.observe(
            observation, F.expr("zeroifnull(max(size(_marks))) AS most_marks")
        )
    )
    preceding_window = f"PARTITION BY {group} ORDER BY {chunk} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    carry_over = F.expr(
        f"last(try_element_at(_marks, -1).{column}) IGNORE NULLS OVER ({preceding_window})"
    )
    if is_broadcastable(chunks):
        chunks = F.broadcast(
            chunks.coalesce(1).withColumns(
                {"_inherited": carry_over, "_at": F.col("_marks._place")}
            )
        )
        return _fill_by_binary_search(
            df.join(chunks, [group, chunk], "left"),
            column,
            order,
            observation.get["most_marks"],
            df.columns,
        )
    running_window = f"PARTITION BY {chunk}, {group} ORDER BY {order} NULLS FIRST ROWS UNBOUNDED PRECEDING"
    fill_exprs = {
        column: F.expr(f"last({column}) IGNORE NULLS OVER ({running_window})"),
        "_is_led": F.expr(f"first({order}) OVER ({running_window}) IS NULL"),
    }
    return (
        df.unionByName(
            chunks.select(group, chunk, carry_over.alias(column)),
            allowMissingColumns=True,
        )
        .withColumns(fill_exprs)
        .filter(
            f"{order} IS NOT NULL AND if(_is_led, true, {_SPLIT_MISMATCH_ERROR_SQL})"
        )
        .drop("_is_led")
    )


def number_rows_per_group(
    df: DataFrame, group: str, chunk: str, order: str
) -> DataFrame:
    """Replace ``order`` with the exact 1-based row number within each group, numbering chunks in parallel."""
    offset_sql = (
        f"sum(count) OVER (PARTITION BY {group} ORDER BY {chunk}) - count AS _offset"
    )
    offsets = df.groupBy(group, chunk).count().selectExpr(group, chunk, offset_sql)
    numbered = df.withColumn(
        order, F.row_number().over(Window.partitionBy(chunk, group).orderBy(order))
    )
    row_number = F.expr(f"coalesce(_offset, {_SPLIT_MISMATCH_ERROR_SQL}) + {order}")
    return (
        numbered.join(offsets, [chunk, group], "left")
        .withColumn(order, row_number)
        .select(df.columns)
    )


def _summarise_chunks(
    df: DataFrame, column: str, group: str, chunk: str, order: str
) -> DataFrame:
    """Return each chunk's ``_first`` and ``_last`` position, and its sorted (position, non-null value) pairs as ``_marks``."""
    value_position = F.expr(f"if({column} IS NULL, NULL, {order}) AS _place")
    value_ranges = df.groupBy(group, chunk, value_position, column).agg(
        F.min(order).alias("_first"), F.max(order).alias("_last")
    )
    return value_ranges.groupBy(group, chunk).agg(
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.expr(
            f"sort_array(collect_list(struct(_place, {column})) FILTER (WHERE {column} IS NOT NULL)) AS _marks"
        ),
    )


def _fill_by_binary_search(
    df: DataFrame,
    column: str,
    order: str,
    max_chunk_values: int,
    output_columns: list[str],
) -> DataFrame:
    """Fill each row with the last non-null value, using a binary search that is unrolled to stay in generated code."""
    df = df.withColumn("_found", F.lit(-1))
    for step in (
        1 << power for power in reversed(range(max_chunk_values.bit_length()))
    ):
        probe_index = f"_found + {step}"
        df = df.withColumn(
            "_found",
            F.expr(f"if(get(_at, {probe_index}) <= {order}, {probe_index}, _found)"),
        )
    fill_sql = f"if({order} BETWEEN _first AND _last, coalesce(get(_marks, _found).{column}, _inherited), {_SPLIT_MISMATCH_ERROR_SQL})"
    # A downstream filter on the value would be pushed down through the search steps, tripling in size with each.
    return prevent_filter_pushdown(
        df.withColumn(column, F.expr(fill_sql)).select(output_columns), [column]
    )
