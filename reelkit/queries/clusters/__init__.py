"""Queries for feature engineering, clustering, and reuse of the fitted feature and cluster models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit import tables
from reelkit.functions.vectors import is_valid_vector
from reelkit.operators import kmeans, neighbours, playlists
from reelkit.operators.centres import ClusterCentres
from reelkit.plans import models
from reelkit.plans import playlists as playlist_jobs
from reelkit.queries.workspace import Workspace

EMBEDDING_WIDTH = 64


def build_features(spark: SparkSession, folder: str) -> DataFrame:
    """Write standardised feature vectors for movies with a release year, and return one row per vector element."""
    workspace = Workspace(spark, folder)
    features = workspace.build(tables.FEATURES)
    return (
        models.load_feature_model(workspace.warehouse)
        .flatten(features)
        .select("item_id", "slot", "slot_name", "feature")
    )


def feature_model_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the feature model, and return the per-feature statistics from the saved table."""
    return Workspace(spark, folder).build(tables.FEATURE_MODEL)


def features_for_new_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the ML movies with the metadata catalog's saved feature model, and return one row per vector element."""
    workspace = Workspace(spark, folder)
    workspace.build(tables.FEATURE_MODEL)
    model = models.load_feature_model(workspace.warehouse)
    encoded = models.encode_movies(
        workspace.ml_movies, workspace.lexicon, model
    ).withColumn("is_unseen", model.is_unseen())
    return model.flatten(encoded).select(
        "item_id", "nf_title", "main_cat", "is_unseen", "slot", "feature"
    )


def mood_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster movies for playlists, selecting k from 3 to 8 by silhouette score, and write the assignments and model."""
    columns = (
        "item_id",
        "nf_title",
        "mood",
        "compound",
        "release_year",
        "categories",
        "cluster",
        "k",
        "silhouette",
    )
    return Workspace(spark, folder).build(tables.CLUSTERED).select(*columns)


def cluster_playlists(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the 50 movies with the highest sentiment scores in each cluster."""
    title_columns = ("nf_title", "mood", "compound", "release_year", "categories")
    ranked_titles = Workspace(spark, folder).build(tables.CLUSTER_PLAYLISTS)
    return ranked_titles.select(
        "item_id", "cluster", "rank_in_cluster", "cluster_size", *title_columns
    )


def cluster_composition(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cluster's mood and genre distribution, to help name its playlist."""
    return playlists.cluster_composition(
        Workspace(spark, folder).build(tables.CLUSTERED)
    )


def explorer_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster movies for the explorer, selecting k from 6 to 10 by silhouette score, and write the predictions."""
    columns = (
        "item_id",
        "nf_title",
        "main_cat",
        "release_year",
        "compound",
        "mood",
        "cluster",
        "k",
        "silhouette",
    )
    return Workspace(spark, folder).build(tables.PREDICTIONS).select(*columns)


def verify_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Build the predictions table, log its columns and first rows, and return the movie count per cluster."""
    workspace = Workspace(spark, folder)
    workspace.build(tables.PREDICTIONS)
    return playlist_jobs.verify_predictions(workspace.warehouse)


def preview_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first ten cluster assignments ordered by title, to spot-check a newly trained model."""
    return playlists.preview_assignments(
        Workspace(spark, folder).build(tables.PREDICTIONS)
    )


def k_sweep_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the silhouette score and cost for each candidate k in the playlist and explorer sweeps."""
    features, _ = Workspace(spark, folder).fit_features()
    return kmeans.compare_presets(
        features, {"playlist": kmeans.PLAYLIST_KS, "explorer": kmeans.EXPLORER_KS}
    )


def score_new_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Save and reload the feature and cluster models, then predict a cluster for each ML movie."""
    workspace = Workspace(spark, folder)
    workspace.build(tables.CLUSTER_MODEL)
    predictions = models.score_new_movies(
        workspace.ml_movies, workspace.lexicon, workspace.warehouse
    )
    title_columns = ("item_id", "nf_title", "main_cat", "release_year", "compound")
    return predictions.select(
        *title_columns, F.col("cluster").cast("int"), "centre", "sq_distance"
    )


def assign_to_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each movie to the nearest supplied cluster centre."""
    features, centres = _features_and_centres(Workspace(spark, folder))
    return centres.assign(features).select("item_id", "cluster", "sq_distance")


def playlists_without_refit(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return cluster playlists for the supplied centres, keeping cluster IDs stable across loads."""
    workspace = Workspace(spark, folder)
    models.rebuild_playlists(*_features_and_centres(workspace), workspace.warehouse)
    return workspace.warehouse.read(tables.CLUSTER_PLAYLISTS).select(
        "cluster",
        "rank_in_cluster",
        "cluster_size",
        "item_id",
        "nf_title",
        "mood",
        "compound",
        "release_year",
    )


def kmeans_warm_start(spark: SparkSession, folder: str) -> DataFrame:
    """Warm-start k-means from the supplied centres, write the result, and return the final cluster assignments."""
    workspace = Workspace(spark, folder)
    assignments = models.retrain_clusters(
        *_features_and_centres(workspace), workspace.warehouse
    )
    return assignments.select("item_id", "cluster", "sq_distance")


def silhouette_by_grouping(spark: SparkSession, folder: str) -> DataFrame:
    """Compare silhouette scores for movies grouped by mood, main category and nearest supplied centre."""
    features, centres = _features_and_centres(Workspace(spark, folder))
    assignments = centres.assign(features).withColumn("centre", F.col("cluster"))
    return kmeans.silhouette_by_grouping(assignments, ["mood", "main_cat", "centre"])


def embedding_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster precomputed dense embeddings, selecting k from the explorer's range."""
    embeddings = Workspace(spark, folder).landing.embeddings()
    vectors = embeddings.filter(is_valid_vector("embedding", EMBEDDING_WIDTH)).select(
        "vec_id", "embedding"
    )
    return (
        kmeans.select_k(vectors, kmeans.EXPLORER_KS, "embedding")
        .label(vectors, "embedding")
        .drop("embedding")
    )


def similar_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each movie's ten nearest neighbours by sentiment, release year and genre."""
    return neighbours.similar_titles(*Workspace(spark, folder).fit_features())


def _features_and_centres(workspace: Workspace) -> tuple[DataFrame, ClusterCentres]:
    features, model = workspace.fit_features()
    return features, ClusterCentres.from_frame(
        workspace.landing.start_centres(), len(model.slots)
    )
