"""Tests for physical plan properties that determine how queries scale."""

import re

import pytest

from reelkit.operators.frames import requires_shuffle
from reelkit.operators.playlists import top_by_mood
from reelkit.queries import explorer, ratings
from reelkit.queries.workspace import Workspace
from tests.support import get_physical_plan


@pytest.fixture
def data(spark, sample_tables, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 1_000)
    return Workspace(spark, sample_tables)


def test_playlists_apply_group_limit_before_single_shuffle(data):
    plan = get_physical_plan(top_by_mood(data.scored))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_mood_filter_does_not_recompute_scores(data):
    assert (
        get_physical_plan(data.scored.filter("mood = 'Dark'")).count(
            "regexp_extract_all"
        )
        == 1
    )


def test_genre_facets_prunes_description_column(spark, data, sample_tables):
    assert "description" not in get_physical_plan(
        explorer.genre_facets(spark, sample_tables)
    )


def test_year_bounds_reads_only_required_columns(spark, data, sample_tables):
    plan = get_physical_plan(explorer.year_bounds(spark, sample_tables))
    assert (
        "ReadSchema: struct<title_type:string,title:string,release_year:string>" in plan
    )


def test_latest_ratings_avoids_single_partition_nested_loops_and_python_udfs(data):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|EvalPython",
        get_physical_plan(data.latest_ratings),
    )


def test_explorer_filters_before_scoring(spark, data, sample_tables):
    plan = get_physical_plan(explorer.explorer_matches(spark, sample_tables))
    assert plan.count("regexp_extract_all") == 1 and plan.index(
        "regexp_extract_all"
    ) < plan.index("LeftSemi")


def test_source_counts_aggregates_ratings_before_join(spark, data, sample_tables):
    plan_above_scan = get_physical_plan(
        ratings.source_counts(spark, sample_tables)
    ).partition("ml_ratings.parquet")[0]
    assert plan_above_scan.rindex("Join") < plan_above_scan.rindex("partial_count")


def test_rating_lines_are_matched_to_headers_without_shuffle(data):
    assert not requires_shuffle(data.nf_ratings)
