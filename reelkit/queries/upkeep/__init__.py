"""Incremental load examples. Each writes an initial snapshot, merges later data, and reports the changes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit import tables
from reelkit.operators import curate, linkage
from reelkit.operators.ratings import recency_key
from reelkit.plans import merges
from reelkit.queries.workspace import Workspace

FIRST_MERGED_DELIVERY = date(2018, 1, 1)


def ratings_upsert(
    spark: SparkSession, folder: str, since: date = FIRST_MERGED_DELIVERY
) -> DataFrame:
    """Upsert ML ratings delivered on or after ``since``, and return all current ratings with their change type."""
    workspace = Workspace(spark, folder)
    table = tables.CURRENT_RATINGS
    for batch in _split_deliveries(workspace.landing.ml_ratings(), since):
        merges.merge_ratings(curate.curate_ratings(batch), workspace.warehouse)
    baseline = workspace.warehouse.read(table, version=0).select(
        *table.keys, recency_key().alias("was")
    )
    change_kind = (
        F.when(F.isnull("was"), "inserted")
        .when(F.col("was") != recency_key(), "updated")
        .otherwise("unchanged")
    )
    return (
        workspace.warehouse.read(table)
        .join(baseline, list(table.keys), "left")
        .withColumn("change_kind", change_kind)
        .drop("was")
    )


def bridge_refresh(
    spark: SparkSession, folder: str, since: date = FIRST_MERGED_DELIVERY
) -> DataFrame:
    """Refresh the bridge with ML movies delivered on or after ``since``, and return added, removed and unchanged pairs."""
    workspace = Workspace(spark, folder)
    initial_movies, new_movies = map(
        curate.curate_movies, _split_deliveries(workspace.landing.ml_movies(), since)
    )
    workspace.warehouse.replace(
        tables.BRIDGE, linkage.bridge_titles(workspace.nf_titles, initial_movies)
    )
    merges.refresh_bridge(
        workspace.nf_titles, workspace.ml_movies, new_movies, workspace.warehouse
    )
    return linkage.compare_bridges(
        workspace.warehouse.read(tables.BRIDGE, version=0),
        workspace.warehouse.read(tables.BRIDGE),
    )


def catalog_revision_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all revisions into the scored catalog, and return it with each title's revision time and previous mood."""
    workspace = Workspace(spark, folder)
    workspace.warehouse.replace(tables.SCORED_CATALOG, workspace.scored)
    previous_moods = workspace.warehouse.read(tables.SCORED_CATALOG).selectExpr(
        "item_id", "mood AS previous_mood"
    )
    merges.merge_revisions(
        workspace.landing.title_revisions(), workspace.lexicon, workspace.warehouse
    )
    revision_times = workspace.warehouse.read(tables.APPLIED_REVISIONS).select(
        "item_id", "revised_at"
    )
    current_catalog = workspace.warehouse.read(tables.SCORED_CATALOG).drop(
        "nf_description"
    )
    return current_catalog.join(revision_times, "item_id", "left").join(
        previous_moods, "item_id", "left"
    )


def _split_deliveries(df: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col("delivered_on") < F.lit(cutoff.isoformat()).cast("date")
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)
