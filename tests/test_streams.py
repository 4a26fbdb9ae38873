"""Tests that each streaming query matches its batch result after a restart and a replayed micro-batch."""

from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from reelkit import tables
from reelkit.operators.features import FeatureModel
from reelkit.operators.lexicon import Lexicon
from reelkit.queries.definitions import definition
from reelkit.queries.workspace import Workspace
from reelkit.sources.scratch import materialize
from reelkit.streaming import catalog, ratings
from reelkit.streaming.runner import Inbox
from tests.support import assert_same_table, collect_sorted_rows, run_sql, write_files

N_BATCHES = 3


@pytest.fixture
def data(spark, awkward_tables):
    return Workspace(spark, awkward_tables)


@pytest.fixture
def check_stream(tmp_path, awkward_tables, warehouse):
    """Return a helper that checks a stream against SQL, deleting the latest checkpoint commit midway to simulate a crash."""

    def assert_stream_matches_batch(
        source_name, write_batch, start_query, target_table, definition_name
    ):
        rows = pq.read_table(f"{awkward_tables}/{source_name}.parquet")
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        source = Inbox(str(input_dir), max_files_per_batch=1)
        for part in range(N_BATCHES - 1):
            write_batch(rows, part, input_dir / f"delivery-{part}")
        start_query(source).awaitTermination()
        for commit_file in Path(
            warehouse.root, "checkpoints", target_table.name, "commits"
        ).glob(f"*{N_BATCHES - 2}*"):
            commit_file.unlink()
        write_batch(rows, N_BATCHES - 1, input_dir / "last-delivery")
        start_query(source).awaitTermination()
        expected = run_sql(definition(definition_name), awkward_tables)
        assert_same_table(
            warehouse.read(target_table).select(expected.column_names).toArrow(),
            expected,
        )

    return assert_stream_matches_batch


def write_parquet_batch(rows, part, path):
    pq.write_table(rows[part::N_BATCHES], path)


def as_csv(rows, part, path):
    pyarrow.csv.write_csv(rows[part::N_BATCHES].drop_columns("delivered_on"), path)


def as_block_file(rows, part, path):
    file_name = sorted(set(rows["file_name"].to_pylist()))[part]
    path.write_text(
        "".join(
            f"{row['raw_line']}\n"
            for row in rows.sort_by("line_no").to_pylist()
            if row["file_name"] == file_name
        )
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_unified_ratings_stream_matches_batch(
    check_stream, data, warehouse, set_conf, broadcast_limit
):
    bridge_df = materialize(data.bridge)
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)

    def start_query(source):
        return ratings.append_unified_ratings(source, bridge_df, warehouse)

    check_stream(
        "ml_ratings",
        as_csv,
        start_query,
        tables.LIVE_UNIFIED_RATINGS,
        "unified_ml_ratings",
    )


def test_monthly_ratings_stream_matches_batch(check_stream, warehouse):
    def start_query(source):
        return ratings.maintain_monthly_ratings(source, warehouse)

    check_stream(
        "ml_ratings", as_csv, start_query, tables.MONTHLY_RATINGS, "monthly_ratings"
    )


def test_nf_totals_stream_matches_batch(check_stream, warehouse, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", 900)

    def start_query(source):
        return ratings.maintain_nf_totals(source, warehouse)

    check_stream(
        "nf_rating_lines",
        as_block_file,
        start_query,
        tables.NF_RATING_TOTALS,
        "nf_rating_totals",
    )


@pytest.mark.parametrize("unused_tokens", [0, 60_000])
def test_predictions_stream_matches_batch(
    spark, check_stream, data, warehouse, unused_tokens
):
    unused_tokens_df = spark.range(unused_tokens).selectExpr(
        "'unused' || id", "1D", "string(NULL)"
    )
    lexicon = Lexicon(data.landing.sentiment_lexicon().union(unused_tokens_df))
    warehouse.replace(
        tables.FEATURE_MODEL, FeatureModel.fit(data.titles).to_frame(spark)
    )

    def start_query(source):
        return catalog.append_predictions(
            source, lexicon, data.landing.start_centres(), warehouse
        )

    check_stream(
        "ml_movies",
        as_csv,
        start_query,
        tables.LIVE_PREDICTIONS,
        "new_title_assignments",
    )


def test_stream_resolves_columns_by_name_and_fails_on_header_mismatch(
    tmp_path, warehouse
):
    source = Inbox(
        write_files(
            tmp_path / "inbox",
            {"b.csv": "movieId,note,userId,timestamp,rating\n900,x,7,60,4\n"},
        )
    )
    query = ratings.maintain_monthly_ratings(source, warehouse)
    query.awaitTermination()
    assert collect_sorted_rows(
        warehouse.read(tables.MONTHLY_RATINGS).drop("month_start")
    ) == [(900, 1, 4.0)]
    assert not query.lastProgress.stateOperators
    write_files(
        tmp_path / "inbox",
        {"a.csv": "userId,note,movieId,timestamp,rating\n7,x,900,60,4\n"},
    )
    with pytest.raises(Exception, match="header does not conform"):
        ratings.maintain_monthly_ratings(source, warehouse).awaitTermination()
