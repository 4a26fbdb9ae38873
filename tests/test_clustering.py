"""Tests for features, k-means, silhouette scores and nearest neighbours against MLlib and brute-force results."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)

from reelkit.operators import kmeans
from reelkit.operators.centres import ClusterCentres
from reelkit.operators.features import FeatureModel
from reelkit.operators.neighbours import similar_titles
from tests import brute_force
from tests.support import create_df, collect_sorted_rows

TITLES_SCHEMA = "item_id bigint, compound double, release_year int, main_cat string"


def titles(spark, category_sizes, seed=0):
    """Generate the given number of titles per category. A third of them share the same score and year."""
    rng = np.random.default_rng(seed)
    categories = [
        category for category, size in category_sizes.items() for _ in range(size)
    ]
    return create_df(
        spark,
        TITLES_SCHEMA,
        *(
            (
                (
                    item_id,
                    round(rng.uniform(-1, 1), 2),
                    int(rng.choice([0, *range(1930, 2021)])),
                    category,
                )
                if item_id % 3
                else (item_id, 0.0, 2019, category)
            )
            for item_id, category in enumerate(categories)
        ),
    )


def create_features_df(spark, vectors):
    return create_df(
        spark,
        "id int, features array<double>",
        *enumerate(np.asarray(vectors, float).tolist()),
    )


def planted(n_points=400):
    centres = np.array([[0, 0, 0], [9, 0, 0], [0, 9, 0], [0, 0, 9]])
    return (
        centres[np.arange(n_points) % 4]
        + np.random.default_rng(1).normal(size=(n_points, 3)).round(1) / 2
    )


def test_features_match_mllib_pipeline(spark):
    titles_df = titles(spark, {"Horror": 7, "Drama": 20, "Comedy": 7})
    stages = [
        StringIndexer(inputCol="main_cat", outputCol="index", handleInvalid="keep"),
        OneHotEncoder(inputCol="index", outputCol="flags"),
        VectorAssembler(inputCols=["compound", "s", "c", "flags"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="scaled", withMean=True),
    ]
    model = FeatureModel.fit(titles_df)
    encoded_df = model.transform(titles_df).selectExpr(
        "*", "sin(release_year / 10 - 200) AS s", "cos(release_year / 10 - 200) AS c"
    )
    for row in Pipeline(stages=stages).fit(encoded_df).transform(encoded_df).collect():
        assert row.features == pytest.approx(list(row.scaled), abs=1e-9)
    assert FeatureModel.from_frame(model.to_frame(spark)) == model


def test_handles_constant_features_and_unseen_categories(spark):
    model = FeatureModel.fit(
        create_df(
            spark,
            TITLES_SCHEMA,
            (1, 0.1, 1999, "A"),
            (2, 0.1, 1999, "A"),
            (3, 0.1, 1999, "B"),
        )
    )
    unseen_row = (
        model.transform(create_df(spark, TITLES_SCHEMA, (4, 0.9, 2020, "C")))
        .select("features", model.is_unseen())
        .first()
    )
    assert tuple(unseen_row) == (
        pytest.approx([0, 0, 0, -2 / 3**0.5, -1 / 3**0.5]),
        True,
    )


def test_feature_model_fits_single_row_and_empty_input(spark):
    assert [
        slot.slot_stddev
        for slot in FeatureModel.fit(
            create_df(spark, TITLES_SCHEMA, (1, 0.1, 1999, "A"))
        ).slots
    ] == [0] * 4
    assert (
        FeatureModel.fit(create_df(spark, TITLES_SCHEMA)).to_frame(spark).count() == 0
    )


def test_sweep_recovers_true_clusters_regardless_of_partitioning(spark):
    vectors = planted(2_000)
    features_df = create_features_df(spark, vectors)
    fits = kmeans.sweep(features_df, [3, 4, 5])
    best = kmeans.best_fit(fits)
    labels = np.array(
        [row.cluster for row in best.label(features_df).orderBy("id").collect()]
    )
    assert best.k == 4 and len(set(zip(labels, np.arange(len(labels)) % 4))) == 4
    for fit in fits:
        distances = brute_force.squared_distances(vectors, fit.centres.coordinates)
        assert fit.cost == pytest.approx(distances.min(axis=1).sum())
        assert fit.silhouette == pytest.approx(
            brute_force.silhouette(vectors, distances.argmin(axis=1))
        )
    assert kmeans.fit_centres(
        features_df.repartition(3), 5
    ).coordinates == pytest.approx(fits[2].centres.coordinates)


def test_finds_small_clusters_in_large_dataset_regardless_of_partitioning(
    spark, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    true_label_expr = "if(id < 15, id div 5, -1)"
    feature_exprs = (
        f"hash(id, {dim}) / 4e9 + if({true_label_expr} = {dim}, 300, 0)"
        for dim in range(3)
    )
    features_df = spark.range(50_000).selectExpr(
        f"{true_label_expr} AS planted",
        f"array({', '.join(feature_exprs)}) AS features",
    )
    fitted_centres = []
    for n_partitions in (1, 3, 7):
        set_conf("spark.sql.shuffle.partitions", n_partitions)
        fitted_centres.append(
            kmeans.fit_centres(
                features_df.repartition(n_partitions), 5, max_iterations=3
            )
        )
        assert fitted_centres[-1].coordinates == pytest.approx(
            fitted_centres[0].coordinates, abs=1e-9
        )
    assignments = collect_sorted_rows(
        fitted_centres[0].assign(features_df).select("planted", "cluster").distinct()
    )
    assert [true_label for true_label, _ in assignments] == [-1, -1, 0, 1, 2] and len(
        {cluster for _, cluster in assignments}
    ) == 5


def test_reusing_stored_sweep_selects_same_model(spark):
    features_df = create_features_df(
        spark, np.random.default_rng(3).normal(size=(60, 2)).tolist()
    )
    stored_fits = kmeans.fits_from_frame(
        kmeans.fits_to_frame(spark, kmeans.sweep(features_df, [2, 3, 4, 5]))
    )
    for k_values in ([3, 4], [5, 6]):
        reused = kmeans.select_k(features_df, k_values, fitted=stored_fits)
        recomputed = kmeans.select_k(features_df, k_values)
        assert (reused.k, reused.silhouette, reused.cost) == (
            recomputed.k,
            recomputed.silhouette,
            recomputed.cost,
        )
        assert np.array_equal(
            reused.centres.coordinates, recomputed.centres.coordinates
        )


def test_selects_smallest_k_with_fewer_distinct_vectors_than_clusters(spark):
    best = kmeans.select_k(
        create_features_df(spark, [[0, 0]] * 3 + [[1, 1]] * 2), [3, 4]
    )
    assert (best.k, best.silhouette) == (3, pytest.approx(1.0))


@pytest.mark.parametrize("vectors", [[], [[1, 2]] * 5])
def test_select_k_raises_on_empty_input_or_identical_vectors(spark, vectors):
    with pytest.raises(ValueError, match="Cannot cluster"):
        kmeans.select_k(create_features_df(spark, vectors), [3, 4])


@pytest.mark.parametrize(
    "vectors, start",
    [
        pytest.param(
            planted(),
            [[1, 1, 1], [1, 1, 1], [2, 0, 1], [99, 99, 99]],
            id="twin and remote centres",
        ),
        pytest.param(
            np.arange(600).reshape(-1, 1) ** 1.1,
            [[0], [1], [2], [3], [4]],
            id="stops unconverged",
        ),
    ],
)
def test_refit_matches_lloyds_algorithm(spark, vectors, start):
    initial_centres = ClusterCentres(
        tuple(range(10, 10 + len(start))), np.array(start, float)
    )
    final_centres = kmeans.refit(create_features_df(spark, vectors), initial_centres)
    assert final_centres.ids == initial_centres.ids
    assert final_centres.coordinates == pytest.approx(
        brute_force.lloyd(vectors, initial_centres.coordinates)
    )


def test_silhouette_handles_duplicates_singletons_and_single_group(spark):
    vectors = np.vstack([planted(40), planted(10)])
    labelled_df = create_features_df(spark, vectors).selectExpr(
        "*", "if(id = 0, 'alone', string(id % 3)) AS mixed", "'all' AS one"
    )
    labels = np.where(np.arange(50) == 0, -1, np.arange(50) % 3)
    assert collect_sorted_rows(
        kmeans.silhouette_by_grouping(labelled_df, ["mixed", "one"])
    ) == [
        ("mixed", 4, pytest.approx(brute_force.silhouette(vectors, labels))),
        ("one", 1, None),
    ]


@pytest.mark.parametrize(
    "sizes",
    [
        {"Drama": 700, "Comedy": 150, "Horror": 11, "Family": 4, "Romance": 1},
        {"Drama": 4, "Comedy": 2},
    ],
)
def test_similar_titles_returns_exact_nearest_neighbours(spark, set_conf, sizes):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    titles_df = titles(spark, sizes)
    model = FeatureModel.fit(titles_df)
    vectors = np.array(
        [
            row.features
            for row in model.transform(titles_df).orderBy("item_id").collect()
        ]
    )
    distances = brute_force.squared_distances(vectors, vectors) + np.diag(
        [np.inf] * len(vectors)
    )
    n_neighbours = min(10, len(vectors) - 1)
    item_ids, ranks, neighbours, actual_distances = np.array(
        collect_sorted_rows(similar_titles(model.transform(titles_df), model))
    ).T.reshape(4, -1, n_neighbours)
    assert (item_ids.T == np.arange(len(vectors))).all() and (
        ranks == np.arange(1, n_neighbours + 1)
    ).all()
    assert all(len(set(row)) == n_neighbours for row in neighbours)
    np.testing.assert_allclose(
        actual_distances, np.sort(distances, axis=1)[:, :n_neighbours], atol=1e-9
    )
    np.testing.assert_allclose(
        actual_distances,
        np.take_along_axis(distances, neighbours.astype(int), axis=1),
        atol=1e-9,
    )
