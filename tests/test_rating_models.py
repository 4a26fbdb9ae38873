"""Tests for biases, predictions and recommendations, using brute-force references and held-out ratings."""

from collections import defaultdict
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from reelkit.operators import alternation, biases
from reelkit.plans.prediction import predict_newest_ratings
from reelkit.sources.scratch import materialize
from tests import brute_force
from tests.support import create_df, collect_sorted_rows, measure_shuffle_writes

LATEST_RATINGS_SCHEMA = (
    "source string, user_id bigint, movie_id bigint, rating double, event_ts timestamp"
)
N_MOVIES = 40


def generate_ratings(n_users=240):
    """Generate ratings for two user groups with opposite tastes. All rate movie 0; user 0 of each source rates all movies."""
    rng = np.random.default_rng(2)
    movie_biases = rng.normal(0, 0.4, N_MOVIES)
    rows = []
    for user_index in range(n_users):
        user_bias = rng.normal(0, 0.5)
        taste_sign = rng.choice([-1, 1])
        other_movie_ids = rng.permutation(np.arange(1, N_MOVIES))[
            : N_MOVIES if user_index < 2 else rng.integers(0, 25)
        ]
        for movie_id in [0, *other_movie_ids.tolist()]:
            rating = np.clip(
                3
                + movie_biases[movie_id]
                + user_bias
                + 0.8 * taste_sign * (-1) ** movie_id
                + rng.normal(0, 0.2),
                0.5,
                5,
            )
            event_ts = datetime(2020, 1, rng.integers(1, 6), tzinfo=UTC)
            rows.append(
                (
                    ["ml", "nf"][user_index % 2],
                    (user_index // 2) * 2**33,
                    movie_id,
                    float(rating),
                    event_ts,
                )
            )
    return rows


ROWS = generate_ratings()


@pytest.fixture(scope="module")
def latest(spark):
    return materialize(create_df(spark, LATEST_RATINGS_SCHEMA, *ROWS).coalesce(2))


@pytest.fixture(scope="module")
def split(latest):
    return biases.hold_out_latest(latest)


@pytest.fixture(scope="module")
def light_users(spark):
    """Return four ratings for each of 10,000 users, spread across 101 movies."""
    columns = (
        "'ml' AS source",
        "id div 4 AS user_id",
        "pmod(hash(id), 101L) AS movie_id",
        "1 + 4 * rand(1) AS rating",
    )
    return materialize(spark.range(40_000, numPartitions=2).selectExpr(*columns))


def compute_rmse(predictions_df):
    return predictions_df.agg(
        F.expr("sqrt(avg(pow(predicted_rating - rating, 2)))")
    ).first()[0]


def collect_predicted_ratings(model, pairs_df):
    return [
        row[-1]
        for row in collect_sorted_rows(
            model.predict(pairs_df).select(*pairs_df.columns, "predicted_rating")
        )
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_biases_match_brute_force_with_movie_and_user_skew(
    spark, monkeypatch, set_conf, broadcast_limit
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    monkeypatch.setattr(alternation, "_MIN_ROWS_PER_TASK", 100)
    rows = ROWS + [("ml", -i, 0, 1.0 + i % 5, None) for i in range(1, 2_500)]
    rows += [("nf", 0, -i, 1.0 + i % 3, None) for i in range(1, 2_500)]
    model = biases.fit_biases(create_df(spark, LATEST_RATINGS_SCHEMA, *rows))
    expected = brute_force.adjusted_ratings([(row[:2], *row[2:4]) for row in rows])
    assert {
        row.movie_id: row.bias + model.mean for row in model.movies.collect()
    } == pytest.approx(expected)


def test_holds_out_latest_rating_per_active_user(split):
    ratings_by_user = defaultdict(list)
    for source, user_id, movie_id, rating, event_ts in ROWS:
        ratings_by_user[source, user_id].append((event_ts, movie_id, rating))
    expected = {
        (*user_key, *max(history)[1:])
        for user_key, history in ratings_by_user.items()
        if len(history) >= 5
    }
    training, held_out = (
        set(collect_sorted_rows(df.select("source", "user_id", "movie_id", "rating")))
        for df in split
    )
    assert held_out == expected
    assert training == {row[:4] for row in ROWS} - expected


def test_predicts_rating_for_cold_start_movie(spark):
    rows = [
        ("ml", 1, movie_id, 10.0, datetime(2020, 1, movie_id, tzinfo=UTC))
        for movie_id in range(1, 6)
    ]
    predictions_df, _ = predict_newest_ratings(
        create_df(spark, LATEST_RATINGS_SCHEMA, *rows)
    )
    assert collect_sorted_rows(predictions_df) == [("ml", 1, 5, 10.0, 5.0)]


def test_bias_iteration_shuffle_scales_with_movies_not_users(
    spark, light_users, monkeypatch, no_broadcast
):
    monkeypatch.setattr(alternation, "_MAX_ROWS_PER_TASK", 10_000)

    def count_shuffled_rows(iterations):
        return measure_shuffle_writes(
            spark, lambda: biases.fit_biases(light_users, iterations)
        )[0]

    assert 0 < count_shuffled_rows(3) - count_shuffled_rows(2) < 500


def test_packing_shuffle_scales_with_blocks_not_ratings(
    spark, light_users, monkeypatch
):
    monkeypatch.setattr(alternation, "_MAX_ROWS_PER_TASK", 10_000)

    def pack_ratings():
        with alternation.laid_out(light_users) as layout:
            layout.routes.count()

    assert 0 < measure_shuffle_writes(spark, pack_ratings)[0] < 100


def test_biases_match_brute_force_when_user_ratings_span_batches(spark, monkeypatch):
    for name, size in {
        "_MAX_ROWS_PER_TASK": 1_000,
        "_ROWS_PER_BATCH": 70,
        "_BATCHES_AT_ONCE": 3,
    }.items():
        monkeypatch.setattr(alternation, name, size)
    rows = sorted(ROWS + ROWS[:50], key=lambda row: row[2])
    model = biases.fit_biases(
        materialize(create_df(spark, LATEST_RATINGS_SCHEMA, *rows).coalesce(2))
    )
    expected = brute_force.adjusted_ratings([(row[:2], *row[2:4]) for row in rows])
    assert {
        row.movie_id: row.bias + model.mean for row in model.movies.collect()
    } == pytest.approx(expected)
