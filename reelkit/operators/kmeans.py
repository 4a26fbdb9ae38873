"""Euclidean k-means on Spark: a sweep that selects k by silhouette score, and a warm-start refit.

MLlib's estimator fits one k at a time, does not accept initial centres, and produces different clusters when the
same rows are partitioned differently. Here all candidates share each pass, and results are reproducible.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.operators.centres import ClusterCentres
from reelkit.operators.frames import collect_bounded, create_small_df
from reelkit.operators.points import (
    GroupStats,
    distinct_points,
    compute_silhouettes,
    summarise_groups,
)
from reelkit.operators.seeding import initialise_centres

log = logging.getLogger(__name__)

PLAYLIST_KS = (3, 4, 5, 6, 7, 8)
EXPLORER_KS = (6, 7, 8, 9, 10)
SEED = 42
MAX_ITERATIONS = 20
TOLERANCE = 1e-4
MAX_FITS = 1_000


@dataclass(frozen=True)
class KMeansFit:
    """A fitted model for one value of k. ``cost`` is the sum of squared distances to the nearest centres."""

    k: int
    centres: ClusterCentres
    silhouette: float | None
    cost: float

    def label(self, df: DataFrame, vector_column: str = "features") -> DataFrame:
        """Add each row's ``cluster``, and the model's ``k`` and ``silhouette``."""
        return self.centres.assign(df, vector_column).select(
            *df.columns,
            F.col("cluster").cast("int"),
            F.lit(self.k).alias("k"),
            F.lit(self.silhouette).cast("double").alias("silhouette"),
        )


def fit_centres(
    df: DataFrame,
    k: int,
    vector_column: str = "features",
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
    seed: int = SEED,
) -> ClusterCentres:
    """Fit k-means for one k. Returns fewer than k centres only if there are fewer than k distinct vectors."""
    with distinct_points(df, vector_column) as points:
        (centres,), _ = _run_lloyd(
            points, initialise_centres(points, [k], seed), max_iterations, tolerance
        )
    return ClusterCentres.numbered(centres)


def sweep(
    df: DataFrame,
    k_values: Iterable[int],
    vector_column: str = "features",
    seed: int = SEED,
) -> list[KMeansFit]:
    """Fit and score k-means for each k. Each fit is independent of the other values in the sweep."""
    k_values = sorted(set(k_values))
    with distinct_points(df, vector_column) as points:
        centres, summaries = _run_lloyd(
            points, initialise_centres(points, k_values, seed)
        )
        scores = compute_silhouettes(points, centres, summaries)
    fits = []
    for k, final_centres, stats, silhouette in zip(
        k_values, centres, summaries, scores
    ):
        sq_offsets = ((stats.means - final_centres[stats.labels]) ** 2).sum(axis=1)
        fits.append(
            KMeansFit(
                k,
                ClusterCentres.numbered(final_centres),
                silhouette,
                float(stats.sizes @ (stats.spreads + sq_offsets)),
            )
        )
        log.info("k=%d: silhouette %s, cost %.4f", k, silhouette, fits[-1].cost)
    return fits


def fits_to_frame(spark: SparkSession, fits: Iterable[KMeansFit]) -> DataFrame:
    """Convert the result of a ``sweep`` to a DataFrame with one row per k."""
    rows = (
        {
            "k": fit.k,
            "centres": fit.centres.coordinates.tolist(),
            "silhouette": fit.silhouette,
            "cost": fit.cost,
        }
        for fit in fits
    )
    return create_small_df(
        spark,
        rows,
        "k int, centres array<array<double>>, silhouette double, cost double",
    )


def fits_from_frame(fits_df: DataFrame) -> list[KMeansFit]:
    """Load sweep results from a DataFrame produced by ``fits_to_frame``."""
    rows = collect_bounded(fits_df, MAX_FITS, "fitted values of k")
    return [
        KMeansFit(
            row.k,
            ClusterCentres.numbered(np.array(row.centres)),
            row.silhouette,
            row.cost,
        )
        for row in rows
    ]


def best_fit(fits: Iterable[KMeansFit]) -> KMeansFit | None:
    """Return the fit with the highest silhouette, breaking ties by smallest k, or ``None`` if no fit has a score."""
    scored = [fit for fit in fits if fit.silhouette is not None]
    return min(scored, key=lambda fit: (-fit.silhouette, fit.k), default=None)


def select_k(
    df: DataFrame,
    k_values: Iterable[int],
    vector_column: str = "features",
    seed: int = SEED,
    fitted: Iterable[KMeansFit] = (),
) -> KMeansFit:
    """Sweep the candidate values of k and return the best fit, ignoring fits with only one non-empty cluster.

    ``fitted`` holds results from an earlier sweep of the same vectors, which are reused instead of refitted.
    """
    k_values = set(k_values)
    fits = [fit for fit in fitted if fit.k in k_values]
    if missing := k_values - {fit.k for fit in fits}:
        fits += sweep(df, missing, vector_column, seed)
    best = best_fit(fits)
    if best is None:
        raise ValueError(
            "Cannot cluster: no value of k separates the vectors into two or more clusters"
        )
    log.info("Chose k=%d with silhouette %.4f", best.k, best.silhouette)
    return best


def compare_presets(df: DataFrame, presets: Mapping[str, Sequence[int]]) -> DataFrame:
    """Return ``(preset, k, silhouette, cost, is_chosen)`` for named ranges of k, fitting each k only once."""
    fits = {
        fit.k: fit
        for fit in sweep(df, (k for k_values in presets.values() for k in k_values))
    }
    rows = []
    for preset, k_values in presets.items():
        best = best_fit(fits[k] for k in k_values)
        rows += [
            {
                "preset": preset,
                "k": k,
                "silhouette": fit.silhouette,
                "cost": fit.cost,
                "is_chosen": fit is best,
            }
            for k, fit in fits.items()
            if k in k_values
        ]
    return create_small_df(
        df.sparkSession,
        rows,
        "preset string, k int, silhouette double, cost double, is_chosen boolean",
    )


def refit(
    df: DataFrame, initial_centres: ClusterCentres, vector_column: str = "features"
) -> ClusterCentres:
    """Warm-start k-means from the given centres. Cluster ids are preserved, and empty clusters keep their centres."""
    if not initial_centres.ids:
        raise ValueError("Cannot refit: no centres were supplied")
    with distinct_points(df, vector_column) as points:
        (final_centres,), _ = _run_lloyd(points, [initial_centres.coordinates])
    return ClusterCentres(initial_centres.ids, final_centres)


def silhouette_by_grouping(
    df: DataFrame, groupings: Sequence[str], vector_column: str = "features"
) -> DataFrame:
    """Score how well each label column separates the vectors, as ``(grouping_name, n_groups, silhouette)``."""
    with distinct_points(df, vector_column, groupings) as points:
        summaries = summarise_groups(points, groupings)
        scores = compute_silhouettes(points, groupings, summaries)
    n_groups = [len(stats.labels) for stats in summaries] or [0] * len(groupings)
    rows = (
        {"grouping_name": name, "n_groups": count, "silhouette": score}
        for name, count, score in zip(groupings, n_groups, scores)
    )
    return create_small_df(
        df.sparkSession, rows, "grouping_name string, n_groups int, silhouette double"
    )


def _run_lloyd(
    points: DataFrame,
    initial_centres: Sequence[np.ndarray],
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> tuple[list[np.ndarray], list[GroupStats]]:
    """Run Lloyd's algorithm on several sets of centres at once, and return the final centres and cluster statistics."""
    centres = [initial.copy() for initial in initial_centres]
    final_stats: dict[int, GroupStats] = {}
    unconverged = set(range(len(centres)))
    for iteration in range(max_iterations + 1):
        # A model that has just converged needs one more pass to compute its final cluster statistics.
        pending = [model for model in range(len(centres)) if model not in final_stats]
        summaries = (
            summarise_groups(points, [centres[model] for model in pending])
            if pending
            else []
        )
        if not summaries:
            break
        for model, stats in zip(pending, summaries):
            shift = np.linalg.norm(
                stats.means - centres[model][stats.labels], axis=1
            ).max()
            if model not in unconverged or iteration == max_iterations or shift == 0:
                final_stats[model] = stats
                continue
            centres[model][stats.labels] = stats.means
            if shift <= tolerance:
                unconverged.remove(model)
    return centres, [final_stats[model] for model in sorted(final_stats)]
