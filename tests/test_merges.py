"""Tests that merges are idempotent, independent of batch order, and write only changed rows."""

from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelkit import schemas, tables
from reelkit.operators import curate, linkage
from reelkit.operators.playlists import top_by_mood
from reelkit.plans import merges
from reelkit.queries.definitions import definition
from reelkit.queries.workspace import Workspace
from tests.support import assert_same_table, create_df, collect_sorted_rows, run_sql


def split_into_thirds(df):
    return [
        df.filter(F.pmod(F.hash(*df.columns), F.lit(3)) == bucket)
        for bucket in range(3)
    ]


def count_rows_in_last_merge(warehouse, table):
    files = Path(warehouse.path(table), "_merges").glob(
        f"{warehouse.version(table):08d}-*/**/*.parquet"
    )
    return sum(pq.read_metadata(file).num_rows for file in files)


def assert_table_matches_sql_definition(warehouse, table, definition_name, data_dir):
    actual = warehouse.read(table).toArrow()
    expected = run_sql(definition(definition_name), data_dir)
    common_columns = [
        column for column in expected.column_names if column in actual.column_names
    ]
    assert_same_table(actual.select(common_columns), expected.select(common_columns))


def test_merge_ratings_is_idempotent_and_matches_sql(spark, awkward_tables, warehouse):
    ratings_df = Workspace(spark, awkward_tables).ml_ratings
    for batch_df in [*split_into_thirds(ratings_df), ratings_df]:
        merges.merge_ratings(batch_df, warehouse)
    assert count_rows_in_last_merge(warehouse, tables.CURRENT_RATINGS) == 0
    assert_table_matches_sql_definition(
        warehouse, tables.CURRENT_RATINGS, "ratings_upsert", awkward_tables
    )


def test_refresh_bridge_is_idempotent_and_matches_sql(spark, awkward_tables, warehouse):
    workspace = Workspace(spark, awkward_tables)
    first_df, second_df, third_df = map(
        curate.curate_movies, split_into_thirds(workspace.landing.ml_movies())
    )
    warehouse.replace(
        tables.BRIDGE,
        linkage.bridge_titles(workspace.nf_titles, first_df.union(second_df)),
    )
    for _ in range(2):
        merges.refresh_bridge(
            workspace.nf_titles, workspace.ml_movies, third_df, warehouse
        )
    assert count_rows_in_last_merge(warehouse, tables.BRIDGE) == 0
    assert_table_matches_sql_definition(
        warehouse, tables.BRIDGE, "bridge_titles", awkward_tables
    )


def test_merge_revisions_is_idempotent_and_matches_sql(
    spark, awkward_tables, warehouse
):
    workspace = Workspace(spark, awkward_tables)
    revisions_df = workspace.landing.title_revisions()
    warehouse.replace(tables.SCORED_CATALOG, workspace.scored)
    for batch_df in [*split_into_thirds(revisions_df), revisions_df]:
        merges.merge_revisions(batch_df, workspace.lexicon, warehouse)
    assert count_rows_in_last_merge(warehouse, tables.SCORED_CATALOG) == 0
    assert_table_matches_sql_definition(
        warehouse, tables.SCORED_CATALOG, "catalog_revision_merge", awkward_tables
    )


def test_rebuilding_scored_catalog_preserves_revisions(spark, awkward_tables):
    workspace = Workspace(spark, awkward_tables)
    first_df, *remaining_dfs = split_into_thirds(workspace.landing.title_revisions())
    for batch_df in (first_df, remaining_dfs[0].union(remaining_dfs[1])):
        workspace.build(tables.SCORED_CATALOG)
        merges.merge_revisions(batch_df, workspace.lexicon, workspace.warehouse)
    for _ in range(2):
        assert_table_matches_sql_definition(
            workspace.warehouse,
            tables.SCORED_CATALOG,
            "catalog_revision_merge",
            awkward_tables,
        )
        workspace.build(tables.SCORED_CATALOG)


@pytest.fixture
def files_read(warehouse, monkeypatch):
    """Record the input files of every warehouse read, keyed by table."""
    original_read = warehouse.read
    files_by_table = defaultdict(set)

    def read_and_record_files(table, *args, **kwargs):
        df = original_read(table, *args, **kwargs)
        files_by_table[table].update(df.inputFiles())
        return df

    monkeypatch.setattr(warehouse, "read", read_and_record_files)
    return files_by_table


@pytest.mark.parametrize(
    "merge, table",
    [
        (merges.merge_ratings, tables.CURRENT_RATINGS),
        (merges.merge_monthly_ratings, tables.DISTINCT_RATINGS),
    ],
)
def test_merging_one_rating_reads_one_bucket(
    spark, warehouse, files_read, merge, table
):
    ratings_df = spark.range(200).selectExpr(
        "id AS user_id", "7L AS movie_id", "3D AS rating", "id * 999999 AS epoch_s"
    )
    merge(ratings_df, warehouse)
    merge(ratings_df.filter("user_id = 5"), warehouse)
    assert (
        len(files_read[table]) == 1
        and len(warehouse.read(table).inputFiles()) == warehouse.n_buckets
    )


def test_live_playlist_refresh_reads_only_changed_bucket_and_recovers_from_failure(
    spark, awkward_tables, warehouse, files_read, monkeypatch
):
    workspace = Workspace(spark, awkward_tables)
    warehouse.replace(tables.SCORED_CATALOG, workspace.scored)
    merges.refresh_live_playlists(warehouse)
    before_df = warehouse.read(tables.LIVE_MOOD_PLAYLISTS)
    top_title = before_df.filter("rank_in_mood = 1").first()
    removal_df = create_df(
        spark,
        schemas.TITLE_REVISIONS,
        (top_title.item_id, 0, "TV Show", None, None, None, None),
    )
    merges.merge_revisions(removal_df, workspace.lexicon, warehouse)
    files_read.clear()

    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost"):
        patch.setattr(
            merges,
            "top_by_mood",
            lambda df: top_by_mood(df).filter("isnull(raise_error('lost'))"),
        )
        merges.refresh_live_playlists(warehouse)
    assert collect_sorted_rows(
        warehouse.read(tables.LIVE_MOOD_PLAYLISTS)
    ) == collect_sorted_rows(before_df)

    merges.refresh_live_playlists(warehouse)
    assert (
        len({Path(file).parent.name for file in files_read[tables.SCORED_CATALOG]}) == 1
    )
    expected_df = top_by_mood(
        workspace.scored.filter(F.col("item_id") != top_title.item_id)
    ).select(before_df.columns)
    assert collect_sorted_rows(
        warehouse.read(tables.LIVE_MOOD_PLAYLISTS)
    ) == collect_sorted_rows(expected_df)
