"""Tests that each query with a SQL definition returns the same result as that SQL."""

import pytest

from reelkit.operators.catalog import catalog_from_movies
from reelkit.operators.curate import parse_title_lines
from reelkit.operators.ratings import distinct_ratings, monthly_ratings
from reelkit.plans.everything import count_output_rows, build_full_flow
from reelkit.queries import all_queries
from reelkit.queries.definitions import definition, definition_files
from reelkit.queries.workspace import Workspace
from tests.awkward import write_tables
from tests.support import assert_same_table, run_sql, run_queries_concurrently

VIEWS = {
    "typed_ml_ratings": lambda workspace: workspace.ml_ratings,
    "typed_ml_movies": lambda workspace: workspace.ml_movies,
    "typed_ml_tags": lambda workspace: workspace.ml_tags,
    "typed_nf_titles": lambda workspace: workspace.nf_titles,
    "typed_nf_title_lines": lambda workspace: parse_title_lines(
        workspace.landing.nf_title_lines()
    ),
    "typed_nf_ratings": lambda workspace: workspace.nf_ratings,
    "catalog_from_metadata": lambda workspace: workspace.catalog,
    "catalog_from_movies": lambda workspace: catalog_from_movies(workspace.ml_movies),
    "monthly_ratings": lambda workspace: monthly_ratings(
        distinct_ratings(workspace.ml_ratings)
    ),
}
QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if name in definition_files()
}
QUERIES_WITH_SQL |= {
    name: lambda spark, tables_dir, view=view: view(Workspace(spark, tables_dir))
    for name, view in VIEWS.items()
}
SAMPLE_QUERY_NAMES = [
    *VIEWS,
    "mood_playlists",
    "unified_ratings",
    "explorer_top_titles",
    "assign_to_centres",
]
SAMPLE_QUERY_NAMES += ["also_liked_movies", "playlist_backtest"]


def assert_matches_sql_definition(future, name, tables_dir):
    expected = run_sql(definition(name), tables_dir)
    assert expected.num_rows > 0
    assert_same_table(future.result(), expected)


@pytest.fixture(scope="module")
def on_awkward_rows(spark, awkward_tables):
    return run_queries_concurrently(spark, QUERIES_WITH_SQL, awkward_tables)


@pytest.fixture(scope="module")
def on_sample_tables(spark, sample_tables):
    return run_queries_concurrently(
        spark,
        {name: QUERIES_WITH_SQL[name] for name in SAMPLE_QUERY_NAMES},
        sample_tables,
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables(on_awkward_rows, awkward_tables, name):
    assert_matches_sql_definition(on_awkward_rows[name], name, awkward_tables)


@pytest.mark.parametrize("name", SAMPLE_QUERY_NAMES)
def test_matches_sql_on_sample_tables(on_sample_tables, sample_tables, name):
    assert_matches_sql_definition(on_sample_tables[name], name, sample_tables)


def test_matches_sql_on_empty_tables(spark, tmp_path):
    tables_dir = write_tables(tmp_path, empty=True)
    aggregate_query_names = (
        "bridge_counts",
        "unify_reconciliation",
        "ingest_field_profile",
        "year_bounds",
        "explorer_kpis",
    )
    queries = {
        name: QUERIES_WITH_SQL[name]
        for name in (*aggregate_query_names, "silhouette_by_grouping", "build_features")
    }
    for name, future in run_queries_concurrently(spark, queries, tables_dir).items():
        assert_same_table(future.result(), run_sql(definition(name), tables_dir))


def test_matches_sql_with_broadcast_disabled(spark, awkward_tables, no_broadcast):
    queries = {
        name: QUERIES_WITH_SQL[name]
        for name in ("latest_ratings", "nf_block_audit", "explorer_top_titles")
    }
    for name, future in run_queries_concurrently(
        spark, queries, awkward_tables
    ).items():
        assert_matches_sql_definition(future, name, awkward_tables)


def test_warehouse_row_counts_match_sql(spark, awkward_tables):
    workspace = Workspace(spark, awkward_tables)
    build_full_flow(workspace.landing).run(workspace.landing, workspace.warehouse)
    assert_same_table(
        count_output_rows(workspace.warehouse).toArrow(),
        run_sql(definition("warehouse_inventory"), awkward_tables),
    )
