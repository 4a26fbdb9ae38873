"""Helpers shared by the tests."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from reelkit.queries import Query

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}


def create_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Create an Arrow table from rows and a Spark DDL schema, such as ``'id bigint, name string'``."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[type_name])
            for name, type_name in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Create a small DataFrame from tuples."""
    return spark.createDataFrame(create_arrow_table(schema, rows))


def evaluate_expression(
    spark: SparkSession, expression: Column, values: Iterable, data_type: str = "string"
) -> list:
    """Evaluate an expression with ``values`` as the ``value`` column, returning the results in input order."""
    df = create_df(spark, f"place int, value {data_type}", *enumerate(values))
    return [
        result
        for _, result in sorted(
            df.select("place", expression).collect(), key=lambda row: row.place
        )
    ]


def write_files(folder: Path, contents: Mapping[str, str | bytes]) -> str:
    """Write files under a folder and return the folder's path."""
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan without executing the query."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_writes(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Run an action and return the number of shuffle records and bytes it writes."""
    stages = _collect_stage_metrics(spark, action)
    return sum(stage.shuffleWriteRecords() for stage in stages), sum(
        stage.shuffleWriteBytes() for stage in stages
    )


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and count the rows it scans, including rows from intermediate tables."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, action))


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sorted((tuple(row) for row in df.collect()), key=_sort_key)


def run_queries_concurrently(
    spark: SparkSession, queries: Mapping[str, Query], folder: str
) -> dict[str, Future[pa.Table]]:
    """Run queries concurrently, since each leaves the machine mostly idle. Exceptions are captured in the futures."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda run=query: run(spark, folder).toArrow())
            for name, query in queries.items()
        }


def run_sql(statement: str, folder: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB, registering each Parquet table in the folder as a view."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same schema and rows, ignoring row order and with a tolerance for doubles."""
    actual = _normalize_timestamps(actual)
    expected = _normalize_timestamps(expected)
    assert actual.schema == expected.schema, f"{actual.schema} != {expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row:
            approx_row = tuple(
                pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == approx_row, f"{actual_row} != {expected_row}"


def _normalize_timestamps(table: pa.Table) -> pa.Table:
    """Cast timestamps to timezone-naive UTC to match DuckDB's output."""
    types = (
        pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        for field in table.schema
    )
    types = (
        pa.list_(arrow_type.value_type) if pa.types.is_list(arrow_type) else arrow_type
        for arrow_type in types
    )
    return table.cast(pa.schema(list(zip(table.column_names, types))))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(row: tuple) -> list[tuple]:
    """Build a nulls-first sort key, rounding doubles so that floating-point noise does not affect the order."""
    return [
        (value is not None, round(value, 7) if isinstance(value, float) else value)
        for value in row
    ]
