"""Tests that genre statistics stay exact when users are hash-partitioned across many tasks."""

import re

from reelkit.operators import ratings
from tests.support import get_physical_plan, collect_sorted_rows


def test_distinct_users_are_counted_only_in_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(ratings, "_RATINGS_PER_TASK", 6)
    user_id_expr = "if(id < 1000, id div 2 % 50, NULL) AS user_id"
    ratings_df = spark.range(1_200, numPartitions=1).selectExpr(
        user_id_expr, "id % 2 AS movie_id", "1D + id % 2 AS rating"
    )
    movies_df = spark.range(4).selectExpr(
        "id % 2 AS movie_id", "array('Drama', '', if(id = 3, 'War', NULL)) genres_array"
    )
    stats_df = ratings.genre_stats(
        ratings_df.selectExpr("*", "0L AS epoch_s"), movies_df
    )
    shuffle_match = re.search(
        r"Exchange hashpartitioning\(rater[^\n]*, (\d+)\)(.*)",
        get_physical_plan(stats_df),
        re.DOTALL,
    )
    assert int(shuffle_match[1]) >= 200 and "Aggregate" not in shuffle_match[2]
    assert collect_sorted_rows(stats_df) == [
        ("Drama", 1970, 1_200, 50, 1.5),
        ("War", 1970, 600, 50, 2.0),
    ]
