"""Tests that similar-movie rankings are exact for any tiling of the movie pairs and that few rows are shuffled."""

import math
from collections import Counter
from itertools import product
from random import Random

import pytest

from reelkit.operators.also_liked import find_similar_movies
from tests.support import create_df, collect_sorted_rows, measure_shuffle_writes

LATEST_RATINGS_SCHEMA = "source string, user_id bigint, movie_id bigint, rating double"


def reference_also_liked(ratings):
    """Rank similar movies by brute force.

    Likes with a null user key count towards a movie's total but form no pairs. Duplicate rows count each time.
    """
    likes = [
        (row[:2], row[2])
        for row in ratings
        if row[2] is not None and (row[3] or 0) >= 4
    ]
    like_counts = Counter(movie for _, movie in likes)
    likes = [
        (user, movie)
        for user, movie in likes
        if None not in user and like_counts[movie] >= 2
    ]
    pair_counts = Counter(
        (a, b)
        for (user, a), (other_user, b) in product(likes, likes)
        if user == other_user and a != b
    )
    for movie in sorted(like_counts):
        candidates = sorted(
            (-n * n / like_counts[b], -n, b)
            for (a, b), n in pair_counts.items()
            if a == movie and n >= 2
        )
        for rank, (_, _, other_movie) in enumerate(candidates[:10], 1):
            n = pair_counts[movie, other_movie]
            yield movie, rank, other_movie, n, n / math.sqrt(
                like_counts[movie] * like_counts[other_movie]
            )


@pytest.mark.parametrize(
    "partitions, broadcast_limit", [(1, "10m"), (8, "-1"), (50, "10m")]
)
def test_nulls_and_duplicates_match_reference_for_any_tiling(
    spark, set_conf, partitions, broadcast_limit
):
    set_conf("spark.sql.shuffle.partitions", partitions)
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rng = Random(5)
    column_values = (
        ["ml", "nf", None],
        [None, *range(30)],
        [None, *range(-5, 25)],
        [None, 3.5, 4.0, 5.0],
    )
    ratings = [tuple(map(rng.choice, column_values)) for _ in range(900)]
    ratings += [
        *ratings[:50],
        *(("ml", 99, movie, 5.0) for movie in range(40)),
        ("nf", 99, 1, 4.0),
    ]
    assert collect_sorted_rows(
        find_similar_movies(create_df(spark, LATEST_RATINGS_SCHEMA, *ratings))
    ) == list(reference_also_liked(ratings))


def test_empty_ratings_return_no_rows(spark):
    assert (
        collect_sorted_rows(
            find_similar_movies(create_df(spark, LATEST_RATINGS_SCHEMA))
        )
        == []
    )


def test_likes_are_partitioned_by_user_once_and_replicated_to_few_tiles(spark):
    n_likes = 20_000
    ratings = spark.range(n_likes).selectExpr(
        "'ml' AS source",
        "id div 10 AS user_id",
        "id * 7 % 60 AS movie_id",
        "5D AS rating",
    )
    shuffled_rows, _ = measure_shuffle_writes(
        spark, lambda: find_similar_movies(ratings).collect()
    )
    assert shuffled_rows < 2.5 * n_likes
