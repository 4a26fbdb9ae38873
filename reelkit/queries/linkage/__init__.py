"""Record linkage across the three catalogs: the bridge table, unmatched titles, and relaxed and fuzzy matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkit import tables
from reelkit.operators import components, fuzzy, linkage, twins
from reelkit.queries.workspace import Workspace


def bridge_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Match the ingested NF and ML catalogs on title and year, or on title alone, and write the bridge table."""
    return Workspace(spark, folder).build(tables.BRIDGE)


def bridge_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row counts of both catalogs and the number of pairs per match tier."""
    workspace = Workspace(spark, folder)
    return twins.bridge_counts(workspace.nf_titles, workspace.ml_movies)


def bridge_best_match(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best ML match for each linked NF movie, with a measure of match ambiguity."""
    return Workspace(spark, folder).twin_bridge.best_matches()


def unmatched_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unmatched movies from both sources, with the reason and the number of ratings dropped."""
    workspace = Workspace(spark, folder)
    return linkage.unmatched_titles(
        workspace.nf_titles,
        workspace.ml_movies,
        workspace.nf_ratings,
        workspace.ml_ratings,
    )


def bridge_relaxed_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Find matches that the bridge misses because of a trailing article or an accented character."""
    workspace = Workspace(spark, folder)
    return linkage.relaxed_links(workspace.nf_titles, workspace.ml_movies)


def fuzzy_title_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest links for unmatched NF movies by fuzzy matching against ML titles from the same year."""
    workspace = Workspace(spark, folder)
    return fuzzy.fuzzy_title_matches(workspace.nf_titles, workspace.ml_movies)


def catalog_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return the links from the metadata catalog to ML movies, used to join moods to ratings and tags."""
    return Workspace(spark, folder).catalog_links


def title_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a shared ID to each connected component of linked entries across the three catalogs."""
    workspace = Workspace(spark, folder)
    return components.group_linked_titles(
        workspace.nf_titles, workspace.ml_movies, workspace.catalog
    )
