"""Tests for the explorer, including tables with null values and missing columns."""

import logging

import pytest

from reelkit import tables
from reelkit.operators import explorer
from reelkit.plans.explorer import load_page
from tests.support import create_df, collect_sorted_rows

TITLES_SCHEMA = "nf_title string, main_cat string, release_year int, compound double"


def listed(titles_df, literal=False, **selection):
    page_df = explorer.build_page(
        explorer.build_explorer_base(titles_df),
        explorer.build_selection(titles_df.sparkSession, **selection),
        literal,
    )
    return page_df.orderBy("list_rank").collect()


def test_fills_nulls_and_drops_rows_without_title(spark):
    titles_df = create_df(
        spark,
        f"{TITLES_SCHEMA}, other int",
        ("A", None, None, None, 1),
        (None, "Drama", 1999, 0.5, 1),
    )
    assert collect_sorted_rows(explorer.build_explorer_base(titles_df)) == [
        ("A", "Unknown", 0, None)
    ]


def test_genre_column_is_required(spark):
    with pytest.raises(ValueError, match="main_cat"):
        explorer.build_explorer_base(create_df(spark, "nf_title string"))


def test_sorts_by_absolute_sentiment_descending(spark):
    scores = {"Mild": -0.4, "Unscored": None, "Bright": 0.6, "Bleak": -0.9}
    page = listed(
        create_df(
            spark,
            TITLES_SCHEMA,
            *((title, "Drama", 1999, score) for title, score in scores.items()),
        )
    )
    assert [row.nf_title for row in page] == ["Bleak", "Bright", "Mild", "Unscored"]
    assert (page[0].n_rows, page[0].avg_sentiment, page[0].newest_year) == (
        4,
        pytest.approx(-0.7 / 3),
        1999,
    )


def test_score_and_year_columns_are_optional(spark):
    page = listed(
        create_df(
            spark,
            "nf_title string, main_cat string",
            ("B", "Drama"),
            ("A", "Drama"),
            ("C", "Horror"),
        )
    )
    assert [(row.nf_title, row.avg_sentiment, row.newest_year) for row in page] == [
        ("A", None, None),
        ("B", None, None),
    ]


def test_search_uses_java_regex_unless_literal(spark):
    titles_df = create_df(
        spark,
        TITLES_SCHEMA,
        *((title, "Drama", 1999, 0.0) for title in ("ÉTÉ (uncut)", "Ete", "Été II")),
    )
    assert [row.nf_title for row in listed(titles_df, query=r"été(?! ii)")] == [
        "ÉTÉ (uncut)"
    ]
    assert listed(titles_df, query="(UNCUT") == []
    assert [
        row.nf_title for row in listed(titles_df, literal=True, query="(UNCUT")
    ] == ["ÉTÉ (uncut)"]


def test_histogram_assigns_boundary_scores_to_upper_bin(spark):
    scores_df = create_df(
        spark,
        "request_id bigint, compound double",
        (1, -1.0),
        (1, -0.05),
        (1, 0.3),
        (1, 1.0),
        (2, 0.1234),
    )
    assert collect_sorted_rows(explorer.sentiment_histogram(scores_df)) == [
        (1, -1.0, -0.9, 1),
        (1, -0.1, 0.0, 1),
        (1, 0.3, 0.4, 1),
        (1, 1.0, 1.1, 1),
        (2, 0.1234, 0.1235, 1),
    ]


def test_empty_table_logs_warning_and_returns_no_rows(spark, warehouse, caplog):
    warehouse.replace(tables.PREDICTIONS, create_df(spark, TITLES_SCHEMA))
    with caplog.at_level(logging.WARNING, "reelkit"):
        assert load_page(warehouse).count() == 0
    assert "holds no titles" in caplog.text
