"""Queries for unified ratings, row count reconciliation, and rating statistics and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit import tables
from reelkit.operators import ratings
from reelkit.operators.biases import fit_biases
from reelkit.plans.prediction import predict_newest_ratings
from reelkit.queries.workspace import Workspace


def unified_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ingested ML and NF ratings to one table with both movie IDs and a common timestamp column."""
    return Workspace(spark, folder).build(tables.UNIFIED_RATINGS)


def source_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return a single row with the per-source and total counts of unified ratings."""
    return unify_reconciliation(spark, folder).agg(
        *ratings.source_counts("unified_rows")
    )


def unify_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile row counts per source, accounting for dropped ratings and join fan-out during unification."""
    workspace = Workspace(spark, folder)
    return ratings.reconcile_counts(
        workspace.ml_ratings, *workspace.views("nf_ratings", "twin_bridge")
    )


def latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest rating per user and movie, dropping redelivered, superseded and join fan-out rows."""
    return Workspace(spark, folder).latest_ratings


def movie_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return rating counts, mean, standard deviation, median and time range for each linked movie in both sources."""
    return ratings.summarise_movies(Workspace(spark, folder).latest_ratings)


def source_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the ML and NF ratings of linked movies, separately for strict and fallback matches."""
    workspace = Workspace(spark, folder)
    return ratings.source_agreement(
        workspace.ml_ratings, workspace.nf_ratings, workspace.bridge
    )


def genre_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audience size and mean rating by ML genre and year."""
    workspace = Workspace(spark, folder)
    return ratings.genre_stats(workspace.ml_ratings, workspace.ml_movies)


def rating_bias_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each movie's rating adjusted for user bias."""
    model = fit_biases(Workspace(spark, folder).opinions)
    return model.movies.withColumn("adjusted_rating", F.col("bias") + model.mean).drop(
        "bias"
    )


def rating_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Return each active user's most recent rating with the prediction from a model trained on all other ratings."""
    predictions, _ = predict_newest_ratings(Workspace(spark, folder).latest_ratings)
    return predictions
