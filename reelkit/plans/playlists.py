"""Playlist pipeline: catalog ingestion, sentiment scoring, feature engineering, clustering and ranking."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelkit import tables
from reelkit.operators import kmeans, playlists
from reelkit.operators.catalog import (
    catalog_from_metadata,
    catalog_from_movies,
    filter_dated_titles,
    with_main_category,
)
from reelkit.operators.features import FeatureModel
from reelkit.operators.frames import drop_null_rows
from reelkit.operators.lexicon import Lexicon
from reelkit.operators.sentiment import score_catalog
from reelkit.plans.flow import Flow, Stage
from reelkit.plans.merges import with_applied_revisions
from reelkit.plans.ratings import ML_MOVIES_STAGE
from reelkit.sources.files import FileLayout, RawFiles
from reelkit.sources.inputs import Inputs
from reelkit.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_TITLE_COLUMNS = (
    "item_id",
    "nf_title",
    "mood",
    "compound",
    "release_year",
    "categories",
    "main_cat",
)


def store_metadata_catalog(inputs: Inputs, warehouse: Warehouse) -> None:
    """Write the movies in the metadata export to the catalog table."""
    warehouse.replace(tables.CATALOG, catalog_from_metadata(inputs.title_metadata()))


def store_derived_catalog(_: Inputs, warehouse: Warehouse) -> None:
    """Write a catalog derived from the curated ML movies."""
    warehouse.replace(
        tables.CATALOG, catalog_from_movies(warehouse.read(tables.ML_MOVIES))
    )


def store_scores(inputs: Inputs, warehouse: Warehouse) -> None:
    """Write the catalog with each description's sentiment score and mood, preserving previously merged revisions."""
    catalog = with_applied_revisions(warehouse.read(tables.CATALOG), warehouse)
    warehouse.replace(
        tables.SCORED_CATALOG,
        score_catalog(catalog, Lexicon(inputs.sentiment_lexicon())),
    )


def store_feature_model(_: Inputs, warehouse: Warehouse) -> None:
    """Fit and save the category order and scaling parameters so that new titles are encoded consistently."""
    warehouse.replace(
        tables.FEATURE_MODEL,
        FeatureModel.fit(_load_training_titles(warehouse)).to_frame(warehouse.spark),
    )


def store_features(_: Inputs, warehouse: Warehouse) -> None:
    """Compute and write feature vectors for all titles that have a release year."""
    model = FeatureModel.from_frame(warehouse.read(tables.FEATURE_MODEL))
    warehouse.replace(
        tables.FEATURES, model.transform(_load_training_titles(warehouse))
    )


def store_sweep(_: Inputs, warehouse: Warehouse) -> None:
    """Fit and save the candidate k-means models for the playlist and explorer clusterings.

    The k ranges overlap, and a single sweep lets all candidates share each pass over the data.
    """
    fits = kmeans.sweep(
        warehouse.read(tables.FEATURES), [*kmeans.PLAYLIST_KS, *kmeans.EXPLORER_KS]
    )
    warehouse.replace(tables.CLUSTER_SWEEP, kmeans.fits_to_frame(warehouse.spark, fits))


def store_clusters(_: Inputs, warehouse: Warehouse, shared_sweep: bool = False) -> None:
    """Cluster the titles for playlists, and write the assignments together with the best model."""
    clustered, best_fit = _fit_and_assign_clusters(
        warehouse, kmeans.PLAYLIST_KS, shared_sweep
    )
    warehouse.replace_all(
        {
            tables.CLUSTERED: clustered,
            tables.CLUSTER_MODEL: best_fit.centres.to_frame(warehouse.spark),
        }
    )


def store_predictions(
    _: Inputs, warehouse: Warehouse, shared_sweep: bool = False
) -> None:
    """Cluster the titles using the explorer's higher k range, and write the predictions."""
    predictions, _ = _fit_and_assign_clusters(
        warehouse, kmeans.EXPLORER_KS, shared_sweep
    )
    warehouse.replace(tables.PREDICTIONS, predictions)


def store_cluster_playlists(_: Inputs, warehouse: Warehouse) -> None:
    """Write the titles with the highest sentiment scores in each cluster."""
    warehouse.replace(
        tables.CLUSTER_PLAYLISTS,
        playlists.top_by_cluster(warehouse.read(tables.CLUSTERED)),
    )


def store_mood_playlists(_: Inputs, warehouse: Warehouse) -> None:
    """Write the top titles per mood with their cluster assignments."""
    warehouse.replace(
        tables.MOOD_PLAYLISTS, playlists.top_by_mood(warehouse.read(tables.CLUSTERED))
    )


def build_playlists_flow(inputs: Inputs, shared_sweep: bool = False) -> Flow:
    """Build the playlists flow, sourcing the catalog from the metadata export or falling back to the ML movies.

    Set ``shared_sweep`` when running both clusterings, so that each selects its own k from a single sweep.
    """
    if inputs.has_title_metadata():
        catalog_stages = [Stage("catalog", store_metadata_catalog, [tables.CATALOG])]
    else:
        log.info(
            "There is no metadata export, so the catalog is derived from the ML movies"
        )
        catalog_stages = [
            ML_MOVIES_STAGE,
            Stage(
                "catalog", store_derived_catalog, [tables.CATALOG], [tables.ML_MOVIES]
            ),
        ]
    return Flow(
        "playlists",
        [
            *catalog_stages,
            Stage(
                "sentiment_scoring",
                store_scores,
                [tables.SCORED_CATALOG],
                [tables.CATALOG],
            ),
            Stage(
                "feature_model",
                store_feature_model,
                [tables.FEATURE_MODEL],
                [tables.SCORED_CATALOG],
            ),
            Stage(
                "build_features",
                store_features,
                [tables.FEATURES],
                [tables.SCORED_CATALOG, tables.FEATURE_MODEL],
            ),
            *_clustering_stages(shared_sweep),
            Stage(
                "cluster_playlists",
                store_cluster_playlists,
                [tables.CLUSTER_PLAYLISTS],
                [tables.CLUSTERED],
            ),
            Stage(
                "mood_playlists",
                store_mood_playlists,
                [tables.MOOD_PLAYLISTS],
                [tables.CLUSTERED],
            ),
        ],
    )


def run_playlists(
    spark: SparkSession,
    input_folders: str | Sequence[str],
    output_folder: str,
    layout: FileLayout | None = None,
    resume: bool = False,
) -> DataFrame:
    """Build the mood and cluster playlist tables from raw files, and return the mood playlists."""
    inputs = RawFiles(spark, input_folders, layout)
    warehouse = Warehouse(spark, output_folder)
    build_playlists_flow(inputs).leading_to(
        tables.MOOD_PLAYLISTS, tables.CLUSTER_PLAYLISTS
    ).run(inputs, warehouse, resume)
    return warehouse.read(tables.MOOD_PLAYLISTS).select(
        "mood",
        "rank_in_mood",
        "item_id",
        "nf_title",
        "compound",
        "release_year",
        "categories",
        "cluster",
    )


def verify_predictions(warehouse: Warehouse) -> DataFrame:
    """Log the predictions table's columns and a preview of its assignments, and return the cluster sizes."""
    predictions = warehouse.read(tables.PREDICTIONS)
    log.info("Prediction columns: %s", ", ".join(predictions.columns))
    for title, cluster in playlists.preview_assignments(predictions).collect():
        log.info("Cluster %d: %s", cluster, title)
    return playlists.cluster_sizes(predictions)


def _load_training_titles(warehouse: Warehouse) -> DataFrame:
    return with_main_category(
        drop_null_rows(
            filter_dated_titles(warehouse.read(tables.SCORED_CATALOG)), ["compound"]
        )
    )


def _clustering_stages(shared_sweep: bool) -> list[Stage]:
    sweep_stages, input_tables = [], [tables.FEATURES]
    if shared_sweep:
        sweep_stages.append(
            Stage(
                "cluster_sweep", store_sweep, [tables.CLUSTER_SWEEP], [tables.FEATURES]
            )
        )
        input_tables.append(tables.CLUSTER_SWEEP)
    clusters_job, predictions_job = (
        partial(job, shared_sweep=shared_sweep)
        for job in (store_clusters, store_predictions)
    )
    return [
        *sweep_stages,
        Stage(
            "mood_clustering",
            clusters_job,
            [tables.CLUSTERED, tables.CLUSTER_MODEL],
            input_tables,
        ),
        Stage(
            "explorer_clustering", predictions_job, [tables.PREDICTIONS], input_tables
        ),
    ]


def _fit_and_assign_clusters(
    warehouse: Warehouse, ks: Sequence[int], shared_sweep: bool
) -> tuple[DataFrame, kmeans.KMeansFit]:
    features = warehouse.read(tables.FEATURES).select(*_TITLE_COLUMNS, "features")
    saved_fits = (
        kmeans.fits_from_frame(warehouse.read(tables.CLUSTER_SWEEP))
        if shared_sweep
        else ()
    )
    best_fit = kmeans.select_k(features, ks, fitted=saved_fits)
    return best_fit.label(features).drop("features"), best_fit
