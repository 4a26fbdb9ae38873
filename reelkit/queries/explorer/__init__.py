"""Queries for the catalog explorer's facets, default page and batched filter selections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkit import tables
from reelkit.operators import explorer
from reelkit.operators.catalog import filter_dated_titles, with_main_category
from reelkit.operators.sentiment import score_catalog
from reelkit.plans.explorer import load_page
from reelkit.queries.workspace import Workspace
from reelkit.sources.scratch import materialize

_TITLE_COLUMNS = ("item_id", "nf_title", "main_cat", "release_year", "mood", "compound")


def explorer_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full explorer catalog with row numbers ordered by category, year and sentiment."""
    # Range partitioning for the sort scans its input twice, so materialize the scores first.
    return explorer.sort_catalog(
        materialize(
            explorer.build_explorer_base(
                Workspace(spark, folder).titles.select(*_TITLE_COLUMNS)
            )
        )
    )


def explorer_default_page(spark: SparkSession, folder: str) -> DataFrame:
    """Write the titles and load the default page: the first genre's top movies by sentiment intensity, with KPIs."""
    workspace = Workspace(spark, folder)
    workspace.warehouse.replace(
        tables.PREDICTIONS, workspace.titles.select(*_TITLE_COLUMNS)
    )
    kpi_columns = ("genre_size", "n_rows", "avg_sentiment", "newest_year")
    return load_page(workspace.warehouse).select(
        "list_rank", *_TITLE_COLUMNS, *kpi_columns
    )


def genre_facets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the genre facets with their movie counts."""
    return explorer.genre_facets(_unscored_titles(Workspace(spark, folder)))


def year_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the default bounds of the release year filter."""
    return explorer.year_bounds(Workspace(spark, folder).catalog)


def explorer_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return all titles matching each selection's genre, year range and title pattern."""
    return _matches(Workspace(spark, folder)).select("request_id", *_TITLE_COLUMNS)


def explorer_top_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top N titles per selection, ranked by sentiment intensity."""
    return _top_matches(Workspace(spark, folder)).select(
        "request_id", "list_rank", *_TITLE_COLUMNS
    )


def explorer_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return each selection's KPIs: displayed row count, mean sentiment and latest release year."""
    workspace = Workspace(spark, folder)
    return explorer.compute_selection_kpis(
        _top_matches(workspace), workspace.landing.explorer_requests()
    )


def sentiment_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sentiment histogram bins for each selection."""
    return explorer.sentiment_histogram(_top_matches(Workspace(spark, folder)))


def year_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return the release year histogram bins for each selection."""
    return explorer.year_histogram(_top_matches(Workspace(spark, folder)))


def _unscored_titles(workspace: Workspace) -> DataFrame:
    """Return titles with their release year and main category, neither of which requires reading descriptions."""
    return with_main_category(filter_dated_titles(workspace.catalog))


def _matches(workspace: Workspace) -> DataFrame:
    selections = explorer.resolve_selections(
        workspace.landing.explorer_requests(), _unscored_titles(workspace)
    )
    titles = explorer.build_explorer_base(_unscored_titles(workspace))
    return explorer.match_titles(
        titles,
        selections,
        lambda df: score_catalog(df, workspace.lexicon).select(*_TITLE_COLUMNS),
    )


def _top_matches(workspace: Workspace) -> DataFrame:
    return explorer.top_by_intensity(_matches(workspace))
