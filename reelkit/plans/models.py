"""Jobs that reuse the stored feature and cluster models instead of fitting them from scratch."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelkit import tables
from reelkit.operators import kmeans
from reelkit.operators.catalog import (
    catalog_from_movies,
    filter_dated_titles,
    with_main_category,
)
from reelkit.operators.centres import ClusterCentres
from reelkit.operators.features import FeatureModel
from reelkit.operators.lexicon import Lexicon
from reelkit.operators.playlists import top_by_cluster
from reelkit.operators.sentiment import score_catalog
from reelkit.sources.warehouse import Warehouse


def load_feature_model(warehouse: Warehouse) -> FeatureModel:
    """Load the feature model from the warehouse."""
    return FeatureModel.from_frame(warehouse.read(tables.FEATURE_MODEL))


def encode_movies(
    ml_movies: DataFrame, lexicon: Lexicon, model: FeatureModel
) -> DataFrame:
    """Score curated ML movies that have a release year and encode them with an existing feature model."""
    return model.transform(
        with_main_category(
            score_catalog(filter_dated_titles(catalog_from_movies(ml_movies)), lexicon)
        )
    )


def score_new_movies(
    ml_movies: DataFrame, lexicon: Lexicon, warehouse: Warehouse
) -> DataFrame:
    """Assign curated ML movies to the stored clusters, adding ``centre`` and ``sq_distance``."""
    model = load_feature_model(warehouse)
    centres = ClusterCentres.from_frame(
        warehouse.read(tables.CLUSTER_MODEL), len(model.slots)
    )
    return centres.assign(encode_movies(ml_movies, lexicon, model))


def rebuild_playlists(
    features: DataFrame, centres: ClusterCentres, warehouse: Warehouse
) -> None:
    """Overwrite the cluster playlists using the given centres, keeping playlist ids stable across catalog loads."""
    warehouse.replace(
        tables.CLUSTER_PLAYLISTS,
        top_by_cluster(centres.assign(features).drop("features", "centre")),
    )


def retrain_clusters(
    features: DataFrame, initial_centres: ClusterCentres, warehouse: Warehouse
) -> DataFrame:
    """Warm-start k-means from the given centres, overwrite the stored model, and return the new cluster assignments."""
    fitted_centres = kmeans.refit(features, initial_centres)
    warehouse.replace(tables.CLUSTER_MODEL, fitted_centres.to_frame(warehouse.spark))
    return fitted_centres.assign(features)
