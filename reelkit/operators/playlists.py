"""Playlists per mood and per cluster, and cluster composition reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkit.operators.catalog import filter_dated_titles
from reelkit.operators.ordering import top_per_large_group

MOOD_PLAYLIST_LENGTH = 100
CLUSTER_PLAYLIST_LENGTH = 50


def playlist_order() -> list[Column]:
    """Return the sort keys: most positive first, then newest. The remaining keys break ties deterministically."""
    tie_breakers = (
        F.asc_nulls_last(name) for name in ("nf_title", "item_id", "categories")
    )
    return [F.desc("compound"), F.desc("release_year"), *tie_breakers]


def top_by_mood(scored: DataFrame, n: int = MOOD_PLAYLIST_LENGTH) -> DataFrame:
    """Return the top ``n`` dated titles per mood, with ``rank_in_mood``. The dark mood ranks least negative first."""
    return top_per_large_group(
        filter_dated_titles(scored), ["mood"], playlist_order(), n, "rank_in_mood"
    )


def top_by_cluster(clustered: DataFrame, n: int = CLUSTER_PLAYLIST_LENGTH) -> DataFrame:
    """Return the top ``n`` titles per cluster, with ``rank_in_cluster`` and the total ``cluster_size``."""
    sizes = cluster_sizes(clustered).withColumnRenamed("n_titles", "cluster_size")
    return top_per_large_group(
        clustered, ["cluster"], playlist_order(), n, "rank_in_cluster"
    ).join(sizes, "cluster")


def cluster_sizes(clustered: DataFrame) -> DataFrame:
    """Return ``(cluster, n_titles)`` for every non-empty cluster."""
    return clustered.groupBy("cluster").agg(F.count("*").alias("n_titles"))


def preview_assignments(clustered: DataFrame, n: int = 10) -> DataFrame:
    """Return the first ``n`` titles by name with their clusters, to spot-check a newly fitted model."""
    return (
        clustered.orderBy("nf_title", "item_id").select("nf_title", "cluster").limit(n)
    )


def cluster_composition(clustered: DataFrame) -> DataFrame:
    """Break down each cluster by mood and main category, which are used to name its playlist."""
    breakdown = clustered.groupBy("cluster", "mood", "main_cat").agg(
        F.count("*").alias("n_titles"),
        F.avg("compound").alias("avg_compound"),
        F.avg("release_year").alias("avg_year"),
    )
    return breakdown.withColumn(
        "cluster_share",
        F.col("n_titles") / F.sum("n_titles").over(Window.partitionBy("cluster")),
    )
