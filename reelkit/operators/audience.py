"""Join moods to ratings to build per-mood audience metrics, user profiles and playlists.

A movie linked to several catalog titles gets the union of their moods.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkit.functions.moods import MOODS, collect_mood_set, has_mood, mood_set_to_array
from reelkit.functions.times import utc_month, utc_year
from reelkit.functions.titles import canonical_title
from reelkit.operators.frames import drop_null_rows, prevent_filter_pushdown
from reelkit.operators.joins import join_lookup
from reelkit.operators.linkage import (
    MATCH_GROUP_KEYS,
    PAIR_KEYS,
    catalog_entries,
    catalog_links,
    match_groups,
    ml_entries,
    nf_entries,
)
from reelkit.operators.ordering import top_per_large_group
from reelkit.operators.playlists import MOOD_PLAYLIST_LENGTH
from reelkit.operators.ratings import USER_KEYS, ml_events, nf_events
from reelkit.sources.scratch import materialize, materialize_all

PRIOR_RATINGS = 20
PERSONAL_PLAYLIST_LENGTH = 10
ROLLUP_LABEL = "all"
# 2^15 registers: a standard error of about 0.6%, and near-exact counts for small audiences.
_SKETCH_PRECISION = 15


class CatalogMatch(NamedTuple):
    """Catalog ``titles`` and ML ``movies``, which are linked if and only if their ``MATCH_GROUP_KEYS`` are equal."""

    titles: DataFrame
    movies: DataFrame


def match_catalog(scored_titles: DataFrame, ml_movies: DataFrame) -> CatalogMatch:
    """Match the two catalogs and materialize the result for reuse by ``movie_moods`` and ``score_rated_titles``."""
    entries = materialize_all(
        catalog_entries(scored_titles, "mood", "release_year"),
        ml_entries(ml_movies).drop("title"),
    )
    titles, movies = match_groups(*entries, "item_id")
    return CatalogMatch(materialize(titles), movies)


def movie_moods(
    scored_titles: DataFrame, ml_movies: DataFrame, matched: CatalogMatch | None = None
) -> DataFrame:
    """Return ``(movie_id, moods)`` with the mood set of every ML movie linked to a catalog title.

    Pass ``matched`` to reuse an existing catalog match instead of computing one.
    """
    if matched is None:
        entries = materialize_all(
            catalog_entries(scored_titles, "mood").drop("nf_title"),
            ml_entries(ml_movies).drop("title"),
        )
        matched = CatalogMatch(*match_groups(*entries, "item_id"))
    titles, movies = matched
    group_moods = titles.groupBy(MATCH_GROUP_KEYS).agg(
        collect_mood_set("mood").alias("moods")
    )
    return (
        join_lookup(movies, group_moods, MATCH_GROUP_KEYS)
        .groupBy("movie_id")
        .agg(F.bit_or("moods").alias("moods"))
    )


def join_bridge_to_moods(bridge: DataFrame, moods: DataFrame) -> DataFrame:
    """Inner-join bridge pairs to ``moods``, so ratings can be enriched with both in a single join."""
    return join_lookup(bridge.select(*PAIR_KEYS), moods, "movie_id")


def propagate_moods(
    nf_titles: DataFrame, ml_movies: DataFrame, moods: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the mood sets of bridged ML movies and those NF movies inherit from them, without enumerating pairs."""
    entries = materialize_all(
        nf_entries(nf_titles).drop("nf_title"), ml_entries(ml_movies).drop("title")
    )
    nf, ml = match_groups(*entries, "nf_movie_id")
    ml = materialize(
        join_lookup(
            join_lookup(ml, nf, MATCH_GROUP_KEYS, "left_semi"), moods, "movie_id"
        )
    )
    mood_union = F.bit_or("moods").alias("moods")
    nf = join_lookup(nf, ml.groupBy(MATCH_GROUP_KEYS).agg(mood_union), MATCH_GROUP_KEYS)
    return ml.groupBy("movie_id").agg(mood_union), nf.groupBy("nf_movie_id").agg(
        mood_union
    )


def rating_trend(mood_ratings: DataFrame) -> DataFrame:
    """Return the rating count, mean and share per source, month and mood. Expects latest ratings with ``moods``."""
    per_mood_set = mood_ratings.groupBy(
        "source", utc_month("event_ts").alias("month_start"), "moods"
    ).agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    per_mood = (
        per_mood_set.withColumn("mood", F.explode(mood_set_to_array("moods")))
        .groupBy("source", "month_start", "mood")
        .agg(
            F.sum("n").alias("n_ratings"),
            (F.sum("total") / F.sum("n")).alias("avg_rating"),
        )
    )
    month_window = Window.partitionBy("source", "month_start")
    return per_mood.withColumn(
        "mood_share", F.col("n_ratings") / F.sum("n_ratings").over(month_window)
    )


def build_user_profiles(mood_ratings: DataFrame) -> DataFrame:
    """Return each user's rating count per mood and the mood with their highest mean rating.

    Ties are broken by most ratings, then alphabetically.
    """
    count_cols = [f"n_{mood.lower()}" for mood in MOODS]
    rating_exprs = [F.when(has_mood("moods", mood), F.col("rating")) for mood in MOODS]
    user_stats = mood_ratings.groupBy(*USER_KEYS).agg(
        *(
            F.count(rating).alias(count_col)
            for rating, count_col in zip(rating_exprs, count_cols)
        ),
        *(F.avg(rating).alias(mood) for rating, mood in zip(rating_exprs, MOODS)),
    )
    candidates = (
        F.expr(
            f"if({count_col} > 0, struct(-{mood} AS low, -{count_col} AS few, '{mood}' AS mood, {mood} AS mean), NULL)"
        )
        for mood, count_col in zip(MOODS, count_cols)
    )
    return user_stats.withColumn("best", F.least(*candidates)).selectExpr(
        "source",
        "user_id",
        *count_cols,
        "best.mood AS favourite_mood",
        "best.mean AS favourite_avg",
    )


def build_playlist_links(
    playlists: DataFrame, catalog: DataFrame, ml_movies: DataFrame
) -> DataFrame:
    """Materialize the ``(item_id, movie_id)`` links for only the titles in ``playlists``."""
    playlist_titles = join_lookup(
        catalog, playlists.select("item_id"), "item_id", "left_semi"
    )
    playlist_titles = materialize(
        playlist_titles.select("item_id", "nf_title", "release_year")
    )
    # Both match tiers require equal titles, so filter out all other movies before the joins.
    title_keys = playlist_titles.select(canonical_title("nf_title").alias("title_key"))
    candidate_movies = join_lookup(
        ml_movies.withColumn("title_key", canonical_title("title")),
        title_keys,
        "title_key",
        "left_semi",
    )
    return materialize(
        catalog_links(playlist_titles, candidate_movies).select("item_id", "movie_id")
    )


def collect_rated_items(ratings: DataFrame, links: DataFrame) -> DataFrame:
    """Collect the set of playlist ``items`` that each user has rated.

    ``links`` comes from ``build_playlist_links``, so the sets are always small.
    """
    linked_ratings = join_lookup(
        ratings.select(*USER_KEYS, "movie_id"), links, "movie_id"
    )
    return linked_ratings.groupBy(*USER_KEYS).agg(
        F.collect_set("item_id").alias("items")
    )


def build_personal_playlists(
    mood_ratings: DataFrame,
    playlists: DataFrame,
    links: DataFrame,
    n: int = PERSONAL_PLAYLIST_LENGTH,
    variants: Sequence[str] = (),
    per_user: DataFrame | None = None,
) -> DataFrame:
    """Return each user's first ``n`` unrated titles from the playlist for their favourite mood.

    Each playlist is joined to users as a single array. The ``variants`` columns distinguish multiple playlists for one
    mood. ``links`` comes from ``build_playlist_links``. ``per_user`` columns are joined before the arrays are exploded.
    ``mood_ratings`` is read twice and the join relies on the size of ``playlists``, so both should be materialized.
    """
    playlist_arrays = playlists.groupBy("mood", *variants).agg(
        F.sort_array(F.collect_list(F.struct("rank_in_mood", "item_id")))[
            "item_id"
        ].alias("queue")
    )
    users = prevent_filter_pushdown(
        build_user_profiles(mood_ratings).selectExpr(
            *USER_KEYS, "favourite_mood AS mood"
        ),
        ["mood"],
    )
    users = users.join(collect_rated_items(mood_ratings, links), USER_KEYS, "left")
    passthrough_cols = list(variants)
    if per_user is not None:
        users = users.join(per_user, USER_KEYS, "left")
        passthrough_cols += [name for name in per_user.columns if name not in USER_KEYS]
    unrated_expr = f"if(items IS NULL, queue, array_except(slice(queue, 1, {n} + size(items)), items))"
    return (
        join_lookup(users, playlist_arrays, "mood")
        .selectExpr(
            *USER_KEYS,
            "mood",
            *passthrough_cols,
            f"posexplode(slice({unrated_expr}, 1, {n})) AS (place, item_id)",
        )
        .selectExpr(
            "source",
            "user_id",
            "place + 1 AS list_rank",
            "mood",
            "item_id",
            *passthrough_cols,
        )
    )


def score_rated_titles(
    titles: DataFrame,
    ml_movies: DataFrame,
    latest_ratings: DataFrame,
    prior_weight: int = PRIOR_RATINGS,
    matched: CatalogMatch | None = None,
) -> DataFrame:
    """Return ``n_ratings`` and a Bayesian average ``score`` for each rated title.

    The score adds ``prior_weight`` pseudo-ratings at the global mean, so a few high ratings cannot dominate it.
    Each title belongs to one match group, so ratings are aggregated per group without enumerating links.
    Pass ``matched`` to reuse an existing catalog match instead of computing one.
    """
    movie_totals = latest_ratings.groupBy("movie_id").agg(
        F.count("*").alias("n"), F.sum("rating").alias("total")
    )
    if matched is None:
        movie_totals, *entries = materialize_all(
            movie_totals,
            catalog_entries(titles, "mood"),
            ml_entries(ml_movies).drop("title"),
        )
        matched = CatalogMatch(*match_groups(*entries, "item_id"))
    else:
        movie_totals = materialize(movie_totals)
    titles, movies = matched
    groups = join_lookup(movies.distinct(), movie_totals, "movie_id").groupBy(
        MATCH_GROUP_KEYS
    )
    group_totals = groups.agg(
        F.sum("n").alias("n_ratings"), F.sum("total").alias("total")
    )
    global_mean = movie_totals.agg(F.sum("total") / F.sum("n")).scalar()
    score = (
        (F.col("total") + prior_weight * global_mean)
        / (F.col("n_ratings") + prior_weight)
    ).alias("score")
    return join_lookup(titles, group_totals, MATCH_GROUP_KEYS).select(
        "item_id", "mood", "nf_title", "n_ratings", score
    )


def top_rated_by_mood(rated: DataFrame, n: int = MOOD_PLAYLIST_LENGTH) -> DataFrame:
    """Return the ``n`` highest-scoring titles per mood from the output of ``score_rated_titles``."""
    ranked = top_per_large_group(
        rated,
        ["mood"],
        [F.desc("score"), F.desc("n_ratings"), "item_id"],
        n,
        "rank_in_mood",
    )
    return ranked.select(
        "mood", "rank_in_mood", "item_id", "nf_title", "n_ratings", "score"
    )


def estimate_audience_sizes(
    ml_ratings: DataFrame,
    nf_ratings: DataFrame,
    ml_moods: DataFrame,
    nf_moods: DataFrame,
) -> DataFrame:
    """Estimate distinct users per mood and year, with 'all' rollups across moods and across years.

    Each task aggregates its ratings into one HyperLogLog sketch per mood and year, and the rollups are unions of those
    sketches, so no user ids are shuffled. ``ml_moods`` and ``nf_moods`` come from ``propagate_moods``.
    """

    def build_mood_events(
        events: DataFrame, moods: DataFrame, join_key: str
    ) -> DataFrame:
        return drop_null_rows(
            join_lookup(events, moods, join_key), ["user_id", "event_ts"]
        ).select(
            "moods",
            F.xxhash64(*USER_KEYS).alias("user"),
            utc_year("event_ts").alias("year"),
        )

    def explode_with_rollup(value: Column) -> Column:
        return F.explode(F.array(value.cast("string"), F.lit(ROLLUP_LABEL)))

    return (
        build_mood_events(ml_events(ml_ratings), ml_moods, "movie_id")
        .unionByName(build_mood_events(nf_events(nf_ratings), nf_moods, "nf_movie_id"))
        .withColumn("mood", F.explode(mood_set_to_array("moods")))
        .groupBy("mood", "year")
        .agg(F.hll_sketch_agg("user", _SKETCH_PRECISION).alias("users"))
        .withColumn("mood", explode_with_rollup(F.col("mood")))
        .withColumn("period", explode_with_rollup(F.col("year")))
        .groupBy("mood", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("n_users"))
    )
