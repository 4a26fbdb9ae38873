"""Baseline rating model: the global mean plus a user bias and a movie bias."""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.functions.expressions import double_literal
from reelkit.operators.alternation import MOVIE, BlockLayout, fit_alternating, laid_out
from reelkit.operators.joins import join_lookup
from reelkit.operators.ratings import HIGHEST_RATING, LOWEST_RATING, USER_KEYS
from reelkit.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ITERATIONS = 10
DAMPING = 5
MIN_RATINGS_TO_HOLD_OUT = 5
# The fit has converged once the standard deviation of an iteration's movie bias changes is within TOLERANCE stars.
TOLERANCE, MAX_ITERATIONS = 1e-3, 100


@dataclass(frozen=True)
class BiasModel:
    """Fitted biases. ``movies`` is ``(movie_id, n_ratings, avg_rating, bias)``; ``users`` holds the same per user."""

    n_ratings: int
    mean: float
    movies: DataFrame
    users: DataFrame
    iterations: int

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_rating`` and a ``movie_mean`` baseline. Unknown users and movies get zero bias."""
        with_biases = join_lookup(
            pairs,
            self.movies.selectExpr(*MOVIE, "avg_rating", "bias AS merit"),
            MOVIE,
            "left",
        )
        with_biases = join_lookup(
            with_biases,
            self.users.selectExpr(*USER_KEYS, "bias AS habit"),
            USER_KEYS,
            "left",
        )
        return with_biases.select(
            *pairs.columns,
            clip_to_rating_scale(
                f"{double_literal(self.mean)} + zeroifnull(merit) + zeroifnull(habit)"
            ).alias("predicted_rating"),
            F.coalesce("avg_rating", F.lit(self.mean)).alias("movie_mean"),
        )


@dataclass(frozen=True)
class BiasUpdateRule:
    """Computes each bias as the damped mean residual after subtracting the global mean and the other side's biases."""

    mean: float
    damping: float = DAMPING

    known = of_users = of_movies = ("bias",)
    n_terms = n_totals = 1

    def fit_users(
        self, raters: np.ndarray, ratings: np.ndarray, movie_params: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        centred = ratings - self.mean
        user_biases = self.solve(
            np.bincount(raters), self.totals(raters, centred - movie_params)
        )
        return user_biases, centred - user_biases.take(raters, axis=1)

    def totals(self, group_ids: np.ndarray, terms: np.ndarray) -> np.ndarray:
        return np.bincount(group_ids, np.where(np.isnan(terms[0]), 0, terms[0]))[None]

    def solve(self, counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
        return totals / (counts + self.damping)


def fit_biases(
    ratings: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    tolerance: float | None = None,
) -> BiasModel:
    """Alternately fit movie and user biases, shrinking each towards zero with ``damping`` pseudo-ratings.

    If ``tolerance`` is set, stop early once the standard deviation of the movie bias changes, weighted by rating count,
    is within it. ``ratings`` is read several times, so it should be materialized.
    """
    with laid_out(ratings) as layout:
        return fit_biases_on_layout(ratings, layout, iterations, damping, tolerance)


def fit_biases_on_layout(
    ratings: DataFrame,
    layout: BlockLayout,
    iterations: int = MAX_ITERATIONS,
    damping: float = DAMPING,
    tolerance: float | None = TOLERANCE,
) -> BiasModel:
    """Fit the biases on an existing block layout that the caller can reuse. Runs until convergence by default."""
    movie_stats = materialize(ratings.groupBy(*MOVIE).agg(*_rating_aggregates()))
    n_ratings, mean = movie_stats.selectExpr(
        "zeroifnull(sum(n_ratings))",
        "zeroifnull(sum(n_ratings * avg_rating) / sum(n_ratings))",
    ).first()

    def step(movies: DataFrame) -> DataFrame:
        return layout.refit_movies(BiasUpdateRule(mean, damping), movies)

    def has_converged(previous: DataFrame, current: DataFrame) -> bool:
        joined = current.join(previous.selectExpr(*MOVIE, "bias AS earlier"), MOVIE)
        deltas = joined.selectExpr("n_ratings", "bias - earlier AS move")
        mean_delta, mean_squared_delta = (
            f"sum(n_ratings * {term}) / sum(n_ratings)"
            for term in ("move", "move * move")
        )
        return (
            deltas.selectExpr(
                f"zeroifnull({mean_squared_delta} - pow({mean_delta}, 2))"
            ).first()[0]
            <= tolerance**2
        )

    initial_bias = f"n_ratings * (avg_rating - {double_literal(mean)}) / (n_ratings + {double_literal(damping)})"
    initial_movies = movie_stats.withColumn("bias", F.expr(initial_bias))
    movies, n_refits = fit_alternating(
        initial_movies, step, iterations - 1, has_converged if tolerance else None
    )
    movies = materialize(movie_stats.join(movies.select(*MOVIE, "bias"), MOVIE))
    user_bias = F.expr(
        f"sum(rating - {double_literal(mean)} - bias) / (count(*) + {double_literal(damping)}) AS bias"
    )
    users = (
        join_lookup(ratings, movies.select(*MOVIE, "bias"), MOVIE)
        .groupBy(*USER_KEYS)
        .agg(*_rating_aggregates(), user_bias)
    )
    return BiasModel(n_ratings, mean, movies, users, 1 + n_refits)


def fit_biases_until_converged(ratings: DataFrame) -> BiasModel:
    """Fit the biases until they converge or ``MAX_ITERATIONS`` is reached."""
    return fit_biases(ratings, MAX_ITERATIONS, tolerance=TOLERANCE)


def hold_out_latest(
    latest_ratings: DataFrame, min_ratings: int = MIN_RATINGS_TO_HOLD_OUT
) -> tuple[DataFrame, DataFrame]:
    """Materialize a ``(training, held_out)`` split of the latest ratings.

    The most recent rating of every user with at least ``min_ratings`` ratings is held out.
    """
    ratings = materialize(
        latest_ratings.select(*USER_KEYS, *MOVIE, "rating", "event_ts")
    )
    held_out = materialize(
        ratings.groupBy(*USER_KEYS)
        .agg(
            F.expr("count(*) AS n"),
            F.expr("max(struct(event_ts, movie_id, rating)) AS newest"),
        )
        .filter(f"n >= {min_ratings}")
        .select("source", "user_id", "newest.movie_id", "newest.rating")
    )
    return (
        materialize(
            ratings.drop("event_ts").join(held_out, [*USER_KEYS, *MOVIE], "left_anti")
        ),
        held_out,
    )


def clip_to_rating_scale(prediction: str) -> Column:
    """Clip a prediction to the valid rating range."""
    return F.expr(f"least(greatest({prediction}, {LOWEST_RATING}D), {HIGHEST_RATING}D)")


def _rating_aggregates() -> list[Column]:
    return [F.expr("count(*) AS n_ratings"), F.expr("avg(rating) AS avg_rating")]
