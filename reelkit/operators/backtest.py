"""Backtest playlist recommendations against the movies that users liked after a cut-off date."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.functions.moods import MOODS
from reelkit.operators import audience
from reelkit.operators.catalog import filter_dated_titles
from reelkit.operators.joins import join_lookup
from reelkit.operators.ordering import top_per_group
from reelkit.operators.playlists import MOOD_PLAYLIST_LENGTH, top_by_mood
from reelkit.operators.ratings import MIN_LIKED_RATING, USER_KEYS
from reelkit.sources.scratch import materialize, materialize_split

CUT_OFF = datetime(2018, 1, 1, tzinfo=UTC)


def backtest_playlists(
    latest_ratings: DataFrame,
    scored_titles: DataFrame,
    ml_movies: DataFrame,
    movie_moods: DataFrame,
    cut_off: datetime = CUT_OFF,
    matched: audience.CatalogMatch | None = None,
) -> DataFrame:
    """Build personal playlists from the ratings before ``cut_off`` and evaluate them against later likes.

    The strategies rank titles by 'sentiment', by rating score ('rated'), or by rating count in any mood ('popular').
    Returns ``(strategy, source, n_users, n_hits, n_items, hit_rate, mean_reciprocal_rank)`` over the users who had a
    profile and later liked a movie. ``latest_ratings`` is read once; ``scored_titles`` is read several times and should
    be materialized. Pass ``matched`` to reuse the result of ``match_catalog(scored_titles, ml_movies)``.
    """
    train_ratings, test_likes = _split_at_cut_off(latest_ratings, cut_off)
    if matched is not None:
        matched = audience.CatalogMatch(
            filter_dated_titles(matched.titles), matched.movies
        )
    rated_titles = materialize(
        audience.score_rated_titles(
            filter_dated_titles(scored_titles),
            ml_movies,
            train_ratings,
            matched=matched,
        )
    )
    strategies = _playlists_by_strategy(scored_titles, rated_titles)
    playlist_entries = (
        playlist.select(
            F.lit(name).alias("strategy"), "mood", "rank_in_mood", "item_id"
        )
        for name, playlist in strategies.items()
    )
    playlist_entries = materialize(reduce(DataFrame.union, playlist_entries))
    links = audience.build_playlist_links(playlist_entries, scored_titles, ml_movies)

    history = materialize(
        join_lookup(
            join_lookup(train_ratings, test_likes, USER_KEYS, "left_semi"),
            movie_moods,
            "movie_id",
        )
    )
    liked_items = audience.collect_rated_items(test_likes, links).withColumnRenamed(
        "items", "liked"
    )
    recommendations = audience.build_personal_playlists(
        history, playlist_entries, links, variants=["strategy"], per_user=liked_items
    )
    user_counts = history.groupBy("source").agg(
        F.count_distinct("user_id").alias("n_users")
    )
    return (
        user_counts.withColumn("strategy", F.explode(F.lit(list(strategies))))
        .join(_count_hits(recommendations), ["strategy", "source"], "left")
        .fillna(0)
        .selectExpr(
            "strategy",
            "source",
            "n_users",
            "n_hits",
            "n_items",
            "n_lucky / n_users AS hit_rate",
            "reciprocals / n_users AS mean_reciprocal_rank",
        )
    )


def _split_at_cut_off(latest_ratings: DataFrame, cut_off: datetime) -> list[DataFrame]:
    """Materialize ratings before the cut-off and later likes separately, so each step scans only the split it needs."""
    is_past = F.unix_seconds("event_ts") < int(cut_off.timestamp())
    split_label = (
        F.when(is_past, "past")
        .when(~is_past & (F.col("rating") >= MIN_LIKED_RATING), "like")
        .alias("role")
    )
    return materialize_split(
        latest_ratings.select(*USER_KEYS, "movie_id", "rating", split_label),
        "role",
        ["past", "like"],
    )


def _count_hits(recommendations: DataFrame) -> DataFrame:
    """Aggregate hit metrics per strategy and source. Each input row must include its user's ``liked`` items.

    Grouping sets aggregate by user and by item in a single pass, so the input need not be materialized.
    """
    keys = ["strategy", "source"]
    hit_rank = F.expr("if(array_contains(liked, item_id), list_rank, NULL)")
    hit_stats = recommendations.groupingSets(
        [[*keys, "user_id"], [*keys, "item_id"]], *keys, "user_id", "item_id"
    ).agg(F.count(hit_rank).alias("hits"), F.min(hit_rank).alias("first"))
    user_hits, first_hit_rank = (
        F.when(F.isnotnull("user_id"), F.col(name)) for name in ("hits", "first")
    )
    return hit_stats.groupBy(keys).agg(
        F.sum(user_hits).alias("n_hits"),
        F.count(first_hit_rank).alias("n_lucky"),
        F.sum(1 / first_hit_rank).alias("reciprocals"),
        F.count("item_id").alias("n_items"),
    )


def _playlists_by_strategy(
    scored_titles: DataFrame, rated_titles: DataFrame
) -> dict[str, DataFrame]:
    popularity_order = [F.desc("n_ratings"), "item_id"]
    popular_titles = (
        rated_titles.orderBy(*popularity_order)
        .limit(MOOD_PLAYLIST_LENGTH)
        .withColumn("mood", F.explode(F.lit(list(MOODS))))
    )
    return {
        "sentiment": top_by_mood(scored_titles),
        "rated": audience.top_rated_by_mood(rated_titles),
        "popular": top_per_group(
            popular_titles,
            ["mood"],
            popularity_order,
            MOOD_PLAYLIST_LENGTH,
            "rank_in_mood",
        ),
    }
