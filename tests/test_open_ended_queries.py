"""Invariant checks for queries whose exact results cannot be expressed in SQL."""

import logging

import numpy as np
import pyarrow.parquet as pq
import pytest

from reelkit.queries import clusters, moods
from reelkit.queries.definitions import definition
from tests import brute_force
from tests.support import run_sql


def run_sql_definition(definition_name, data_dir):
    return run_sql(definition(definition_name), data_dir).to_pandas()


def assert_valid_clustering(result, vectors, candidate_ks):
    labels = result.cluster.to_numpy()
    (k,), (silhouette,) = set(result.k), set(result.silhouette)
    unique_labels = np.unique(labels)
    centroids = np.array(
        [vectors[labels == label].mean(axis=0) for label in unique_labels]
    )
    assert k in candidate_ks and set(unique_labels) <= set(range(k))
    assert silhouette == pytest.approx(brute_force.silhouette(vectors, labels))
    assert (
        unique_labels[brute_force.squared_distances(vectors, centroids).argmin(axis=1)]
        == labels
    ).mean() >= 0.9


@pytest.fixture(scope="module")
def features(sample_tables):
    return run_sql_definition("build_features", sample_tables).pivot(
        index="item_id", columns="slot", values="feature"
    )


def test_kmeans_warm_start_from_ragged_centroids_matches_brute_force(
    spark, awkward_tables
):
    vectors = (
        run_sql_definition("build_features", awkward_tables)
        .pivot(index="item_id", columns="slot", values="feature")
        .to_numpy()
    )
    initial_centroids = run_sql_definition("centre_slots", awkward_tables).pivot(
        index="centre_id", columns="slot", values="coordinate"
    )
    distances = brute_force.squared_distances(
        vectors, brute_force.lloyd(vectors, initial_centroids.to_numpy())
    )
    result = (
        clusters.kmeans_warm_start(spark, awkward_tables)
        .toPandas()
        .sort_values("item_id")
    )
    assert list(result.cluster) == list(
        initial_centroids.index[distances.argmin(axis=1)]
    )
    assert list(result.sq_distance) == pytest.approx(distances.min(axis=1))


def test_approx_quantiles_are_observed_scores_within_rank_tolerance(
    spark, awkward_tables
):
    titles = run_sql_definition("sentiment_scoring", awkward_tables).merge(
        run_sql_definition("main_categories", awkward_tables), on="item_id"
    )
    quantiles = moods.approx_sentiment_quantiles(spark, awkward_tables).collect()
    assert len(quantiles) == 5 * titles.main_cat.nunique()
    for category, percentile, score in quantiles:
        scores = titles.compound[titles.main_cat == category]
        assert score in set(scores)
        assert (scores < score).mean() <= (percentile + 1) / 100 and (
            scores <= score
        ).mean() >= (percentile - 1) / 100
