"""Tests that the backtest avoids redundant scans and catalog matching, and handles edge-case rows."""

from datetime import timedelta
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from reelkit.operators import audience
from reelkit.operators.backtest import CUT_OFF, backtest_playlists
from reelkit.queries.audience import playlist_backtest
from reelkit.queries.definitions import definition
from reelkit.sources.scratch import materialize, materialize_all
from tests.support import (
    assert_same_table,
    create_df,
    collect_sorted_rows,
    count_rows_read,
    run_sql,
)

LATEST_RATINGS_SCHEMA = (
    "source string, user_id bigint, movie_id bigint, rating double, event_ts timestamp"
)
BEFORE_CUT_OFF = CUT_OFF - timedelta(seconds=1)


@pytest.fixture(scope="module")
def catalogs(spark):
    """Return the scored titles, ML movies and movie moods. Title 4 has no year, so playlists exclude it."""
    scored_df = create_df(
        spark,
        "item_id bigint, nf_title string, categories string, release_year int, compound double, mood string",
        (1, "Harbor", "Dramas", 1999, -0.5, "Dark"),
        (2, "Lantern", "Dramas", 2000, -0.6, "Dark"),
        (3, "Orchard", None, 2001, -0.7, "Dark"),
        (4, "Meadow", "Dramas", None, 0.2, "Positive"),
        (5, None, None, 2002, 0.0, "Neutral"),
    )
    titles = [
        (1, "Harbor (1999)"),
        (2, "The Lantern"),
        (2, "The Lantern"),
        (3, "Orchard (2001)"),
        (4, "Meadow"),
    ]
    movies_df = create_df(
        spark,
        "movie_id bigint, title string",
        *titles,
        (5, None),
        (None, "Harbor (1999)"),
    )
    scored_df, movies_df = materialize_all(scored_df, movies_df)
    return scored_df, movies_df, materialize(audience.movie_moods(scored_df, movies_df))


def test_each_step_scans_only_its_side_of_cutoff(spark, catalogs):
    n_ratings = 40_000
    ratings_df = spark.range(n_ratings).selectExpr(
        "'ml' AS source",
        "id div 4 AS user_id",
        "id % 4 + 1 AS movie_id",
        "double(id % 5 + 1) AS rating",
    )
    ratings_df = materialize(
        ratings_df.withColumn(
            "event_ts",
            F.when(F.col("movie_id") <= 2, BEFORE_CUT_OFF).otherwise(CUT_OFF),
        )
    )
    assert (
        count_rows_read(
            spark, lambda: backtest_playlists(ratings_df, *catalogs).collect()
        )
        < 4 * n_ratings
    )


def test_catalog_is_matched_once(spark, awkward_tables, no_broadcast, monkeypatch):
    monkeypatch.setattr(audience, "match_groups", Mock(wraps=audience.match_groups))
    result = playlist_backtest(spark, awkward_tables).toArrow()
    assert_same_table(result, run_sql(definition("playlist_backtest"), awkward_tables))
    assert audience.match_groups.call_count == 1


def test_handles_nulls_duplicates_and_users_without_playlist(spark, catalogs):
    ratings_df = create_df(
        spark,
        LATEST_RATINGS_SCHEMA,
        *2 * [("ml", 1, 1, 5.0, BEFORE_CUT_OFF), ("ml", 1, 3, 4.0, CUT_OFF)],
        *[
            ("ml", 2, 3, 3.0, BEFORE_CUT_OFF),
            ("ml", 2, 1, 5.0, None),
            ("ml", 2, 2, None, CUT_OFF),
        ],
        *[("ml", None, 1, 5.0, BEFORE_CUT_OFF), ("ml", None, 2, 5.0, CUT_OFF)],
        *[("nf", 1, 4, 5.0, BEFORE_CUT_OFF), ("nf", 1, None, 5.0, CUT_OFF)],
    )
    assert collect_sorted_rows(backtest_playlists(ratings_df, *catalogs)) == [
        ("popular", "ml", 1, 1, 1, 1.0, 1.0),
        ("popular", "nf", 1, 0, 2, 0.0, 0.0),
        ("rated", "ml", 1, 1, 1, 1.0, 1.0),
        ("rated", "nf", 1, 0, 0, 0.0, 0.0),
        ("sentiment", "ml", 1, 1, 2, 1.0, 0.5),
        ("sentiment", "nf", 1, 0, 0, 0.0, 0.0),
    ]


@pytest.mark.parametrize(
    "rows", [[], [("ml", 1, 1, 5.0, BEFORE_CUT_OFF)], [("ml", 1, 1, 5.0, CUT_OFF)]]
)
def test_returns_empty_without_ratings_on_both_sides_of_cutoff(spark, catalogs, rows):
    assert (
        collect_sorted_rows(
            backtest_playlists(
                create_df(spark, LATEST_RATINGS_SCHEMA, *rows), *catalogs
            )
        )
        == []
    )
