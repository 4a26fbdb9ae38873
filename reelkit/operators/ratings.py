"""Unify the two rating sources and compute rating statistics.

User ids are independent across sources, so a user is always identified by ``(source, user_id)``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkit.functions.times import (
    date_to_timestamp,
    epoch_to_timestamp,
    utc_month,
    utc_year,
)
from reelkit.operators.frames import drop_null_rows, materialize_if_needed
from reelkit.operators.joins import join_lookup
from reelkit.operators.linkage import PAIR_KEYS, bridge_tier
from reelkit.operators.twins import CompactBridge
from reelkit.sources.scratch import materialize, materialize_all

ML, NF = "ml", "nf"
USER_KEYS = ["user_id", "source"]
LOWEST_RATING, HIGHEST_RATING = 0.5, 5.0
MIN_LIKED_RATING = 4.0
UNIFIED_COLUMNS = ("source", "user_id", "movie_id", "nf_movie_id", "rating", "event_ts")

_RATINGS_PER_TASK = 500_000


def ml_events(ml_ratings: DataFrame) -> DataFrame:
    """Project curated ML ratings to ``(source, user_id, movie_id, rating, event_ts)``."""
    event_ts = epoch_to_timestamp("epoch_s").alias("event_ts")
    return ml_ratings.select(
        F.lit(ML).alias("source"), "user_id", "movie_id", "rating", event_ts
    )


def nf_events(nf_ratings: DataFrame) -> DataFrame:
    """Project parsed NF ratings to ``(source, user_id, nf_movie_id, rating, event_ts)`` without rescaling them."""
    rating = F.col("rating").cast("double")
    event_ts = date_to_timestamp("rated_on").alias("event_ts")
    return nf_ratings.select(
        F.lit(NF).alias("source"), "user_id", "nf_movie_id", rating, event_ts
    )


def attach_crosswalk(events: DataFrame, bridge: DataFrame, on: str) -> DataFrame:
    """Add the other catalog's movie id, with one row per rating and matching pair. Unmatched ratings are dropped."""
    return join_lookup(events, bridge.select(*PAIR_KEYS), on).select(*UNIFIED_COLUMNS)


def unify_ratings(
    ml_ratings: DataFrame, nf_ratings: DataFrame, bridge: DataFrame
) -> DataFrame:
    """Union the bridged ratings from both sources, with both movie ids and a common timestamp column."""
    pairs = materialize_if_needed(bridge.select(*PAIR_KEYS))
    return attach_crosswalk(ml_events(ml_ratings), pairs, "movie_id").unionByName(
        attach_crosswalk(nf_events(nf_ratings), pairs, "nf_movie_id")
    )


def source_counts(weight_expr: str = "1") -> list[Column]:
    """Build aggregates that count unified ratings per source and in total, weighting each row by ``weight_expr``."""
    count_exprs = {
        source: f"if(source = '{source}', {weight_expr}, 0)" for source in (ML, NF)
    } | {"total": weight_expr}
    return [
        F.expr(f"zeroifnull(sum({expr})) AS {name}_rows")
        for name, expr in count_exprs.items()
    ]


def recency_key() -> Column:
    """Return the sort key for selecting the latest rating: event time, with ties going to the higher rating."""
    return F.struct("event_ts", "rating")


def keep_latest(
    events: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest ``rating`` and ``event_ts`` per key, followed by any additional aggregates."""
    grouped = events.groupBy(*keys).agg(
        F.max(recency_key()).alias("_latest"), *extra_aggs
    )
    return grouped.select(
        *keys, "_latest.rating", "_latest.event_ts", *grouped.columns[len(keys) + 1 :]
    )


def filter_complete_events(events: DataFrame) -> DataFrame:
    """Drop events with a null user id, movie id, rating or timestamp."""
    return drop_null_rows(events, ["user_id", "movie_id", "rating", "event_ts"])


def latest_ratings(
    ml_ratings: DataFrame, nf_ratings: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return the latest rating per user and ML movie; ``n_rows`` is the unified row count before deduplication.

    ``pairs`` contains both movie ids. Its other columns are treated as ML movie attributes and passed through,
    which avoids a second join on the ratings.
    """
    pairs = materialize_if_needed(pairs)
    extra_columns = [name for name in pairs.columns if name not in PAIR_KEYS]

    def deduplicate(source: str, events: DataFrame, count_expr: str) -> DataFrame:
        latest = keep_latest(
            filter_complete_events(events),
            ["user_id", "movie_id", *extra_columns],
            F.expr(f"{count_expr} AS n_rows"),
        )
        return latest.selectExpr(
            f"'{source}' AS source",
            "user_id",
            "movie_id",
            "rating",
            "event_ts",
            "n_rows",
            *extra_columns,
        )

    # Weight each ML rating by its movie's pair count to avoid join fan-out.
    ml_movies = pairs.groupBy("movie_id", *extra_columns).agg(
        F.count("*").alias("n_pairs")
    )
    ml_latest = deduplicate(
        ML, join_lookup(ml_events(ml_ratings), ml_movies, "movie_id"), "sum(n_pairs)"
    )
    return ml_latest.unionByName(
        deduplicate(
            NF, join_lookup(nf_events(nf_ratings), pairs, "nf_movie_id"), "count(*)"
        )
    )


def reconcile_counts(
    ml_ratings: DataFrame, nf_ratings: DataFrame, bridge: CompactBridge
) -> DataFrame:
    """Count the ratings per source that unification drops, keeps and adds through join fan-out."""
    count_exprs = {
        "input_rows": "n",
        "no_movie_rows": "if(movie IS NULL, n, 0)",
        "unbridged_rows": "if(movie IS NOT NULL AND n_pairs IS NULL, n, 0)",
        "bridged_rows": "if(n_pairs IS NOT NULL, n, 0)",
        "extra_rows": "n * (n_pairs - 1)",
        "unified_rows": "n * n_pairs",
    }

    def reconcile_source(source: str, ratings: DataFrame, key: str) -> DataFrame:
        rating_counts = ratings.groupBy(F.col(key).alias("movie")).agg(
            F.count("*").alias("n")
        )
        pair_counts = bridge.pair_counts(key).withColumnRenamed(key, "movie")
        return rating_counts.join(pair_counts, "movie", "left").selectExpr(
            f"'{source}' AS source",
            *(
                f"coalesce(sum({expr}), 0) AS {name}"
                for name, expr in count_exprs.items()
            ),
        )

    return reconcile_source(ML, ml_ratings, "movie_id").unionByName(
        reconcile_source(NF, nf_ratings, "nf_movie_id")
    )


def summarise_movies(ratings: DataFrame) -> DataFrame:
    """Compute per-movie counts, mean, standard deviation, exact median and time range from the latest ratings.

    Statistics are derived from a per-movie histogram, so even a heavily rated movie needs only one row per rating value.
    """
    histogram = ratings.groupBy("movie_id", "rating").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("source") == ML).alias("n_ml"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
    n = F.col("n")
    rating = F.col("rating")
    total = F.col("total")
    cumulative_count = F.col("up_to")
    movie_window = Window.partitionBy("movie_id")
    cumulative_histogram = histogram.withColumns(
        {
            "total": F.sum(n).over(movie_window),
            "mean": F.sum(n * rating).over(movie_window) / F.sum(n).over(movie_window),
            "up_to": F.sum(n).over(movie_window.orderBy(rating)),
        }
    )
    sum_squared_deviations = F.sum(n * (rating - F.col("mean")) ** 2)
    middle_values_sum = F.min(F.when(2 * cumulative_count >= total, rating)) + F.min(
        F.when(2 * cumulative_count > total, rating)
    )
    return cumulative_histogram.groupBy("movie_id").agg(
        F.sum("n_ml").alias("n_ml"),
        (F.sum(n) - F.sum("n_ml")).alias("n_nf"),
        F.max("mean").alias("avg_rating"),
        F.sqrt(F.try_divide(sum_squared_deviations, F.sum(n) - 1)).alias(
            "stddev_rating"
        ),
        (middle_values_sum / 2).alias("median_rating"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def source_agreement(
    ml_ratings: DataFrame, nf_ratings: DataFrame, bridge: DataFrame
) -> DataFrame:
    """Compare the two sources' mean ratings of linked movies per tier. Low agreement suggests false matches."""
    pairs, ml_means, nf_means = materialize_all(
        bridge.select(*PAIR_KEYS, bridge_tier().alias("tier")),
        ml_ratings.groupBy("movie_id").agg(F.avg("rating").alias("ml")),
        nf_ratings.groupBy("nf_movie_id").agg(F.avg("rating").alias("nf")),
    )
    pairs = join_lookup(
        join_lookup(pairs, ml_means, "movie_id"), nf_means, "nf_movie_id"
    )
    rating_diff = F.col("nf") - F.col("ml")
    both_have_variance = (F.min("ml") < F.max("ml")) & (F.min("nf") < F.max("nf"))
    pearson = F.try_divide(
        F.covar_pop("ml", "nf"), F.stddev_pop("ml") * F.stddev_pop("nf")
    )
    return (
        drop_null_rows(pairs, ["ml", "nf"])
        .groupBy("tier")
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg(rating_diff).alias("mean_gap"),
            F.avg(F.abs(rating_diff)).alias("mean_abs_gap"),
            F.when(both_have_variance, pearson).alias("correlation"),
        )
    )


def genre_stats(ml_ratings: DataFrame, ml_movies: DataFrame) -> DataFrame:
    """Compute the rating count, exact distinct user count and mean rating per ML genre and year.

    Ratings are repartitioned by user and year before genres are exploded, with the partition count scaled to the rows.
    Each task therefore deduplicates only its own users, regardless of file size, and the partial counts can be summed.
    """
    movie_genres = ml_movies.select(
        "movie_id", F.explode_outer("genres_array").alias("genre")
    )
    genres = materialize(
        movie_genres.filter("genre <> ''")
        .groupBy("movie_id")
        .agg(F.collect_set("genre").alias("genres"))
    )
    ratings = drop_null_rows(ml_events(ml_ratings), ["rating", "event_ts"]).select(
        "movie_id", "user_id", "rating", utc_year("event_ts").alias("rating_year")
    )
    # Partition ratings with a null user id by movie id instead, to avoid skew on the null key.
    ratings_with_genres = join_lookup(ratings, genres, "movie_id").selectExpr(
        "coalesce(user_id, movie_id) AS rater",
        "user_id IS NOT NULL AS is_user",
        "rating_year",
        "rating",
        "genres",
    )
    parallelism = ml_ratings.sparkSession.sparkContext.defaultParallelism
    rater_totals = (
        ratings_with_genres.repartition(
            max(parallelism, math.ceil(ml_ratings.count() / _RATINGS_PER_TASK)),
            "rater",
            "rating_year",
        )
        .withColumn("genre", F.explode("genres"))
        .groupBy("rater", "is_user", "rating_year", "genre")
        .agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    )
    return rater_totals.groupBy("genre", "rating_year").agg(
        F.zeroifnull(F.sum("n")).alias("n_ratings"),
        F.count_if("is_user").alias("n_users"),
        (F.sum("total") / F.sum("n")).alias("avg_rating"),
    )


def distinct_ratings(ml_ratings: DataFrame) -> DataFrame:
    """Drop incomplete and duplicate ratings and add ``month_start``, the start of each rating's UTC month."""
    events = filter_complete_events(ml_events(ml_ratings)).drop("source").distinct()
    return events.withColumn("month_start", utc_month("event_ts"))


def monthly_ratings(ratings: DataFrame) -> DataFrame:
    """Aggregate the output of ``distinct_ratings`` to a count and mean per movie and month."""
    aggregates = F.count("*").alias("n_ratings"), F.avg("rating").alias("avg_rating")
    return ratings.groupBy("movie_id", "month_start").agg(*aggregates)
