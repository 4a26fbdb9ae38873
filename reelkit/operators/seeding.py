"""Cluster centre initialisation with parallel k-means++ (Bahmani et al., "Scalable K-Means++", 2012).

Each pass samples a few candidates, with a probability that increases with a point's weight and its squared distance
to the nearest existing candidate. Randomness comes from hashing the coordinates, so it is independent of partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.operators.kernels import as_matrix, squared_distances
from reelkit.operators.points import summarise_groups

SAMPLES_PER_PASS = 16
MIN_PASSES = 3


def initialise_centres(
    points: DataFrame, k_values: Sequence[int], seed: int
) -> list[np.ndarray]:
    """Return k initial centres for each k, or all points if there are fewer. Each result is independent of the other ks.

    Candidates are weighted by the points nearest to them, and the centres are then selected from the candidates.
    """
    passes_by_k = {
        k: max(MIN_PASSES, math.ceil(2 * k / SAMPLES_PER_PASS)) for k in k_values
    }
    candidate_history = [_sample_candidates(points, None, seed, 0)]
    if not len(candidate_history[0]):
        raise ValueError("Cannot cluster: there are no vectors")
    for pass_index in range(1, max(passes_by_k.values())):
        sampled = _sample_candidates(points, candidate_history[-1], seed, pass_index)
        candidate_history.append(np.vstack([candidate_history[-1], *sampled]))
    candidates = {
        n_passes: candidate_history[n_passes - 1] for n_passes in passes_by_k.values()
    }
    summaries = dict(
        zip(candidates, summarise_groups(points, list(candidates.values())))
    )
    return [
        _select_centres(
            candidates[n_passes][summaries[n_passes].labels],
            summaries[n_passes].sizes,
            k,
        )
        for k, n_passes in passes_by_k.items()
    ]


def _sample_candidates(
    points: DataFrame, candidates: np.ndarray | None, seed: int, pass_index: int
) -> np.ndarray:
    """Sample points without replacement, ranking them by sampling weight divided by an exponential variate."""

    def select_top_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            priority = batch["priority"].to_numpy()
            if candidates is not None:
                priority = priority * squared_distances(
                    as_matrix(batch["vector"]), candidates
                ).min(axis=1)
            top_indices = np.argsort(-priority)[:SAMPLES_PER_PASS]
            yield pa.record_batch(
                {
                    "vector": batch["vector"].take(top_indices),
                    "priority": priority[top_indices],
                }
            )

    # Hash in single precision to ignore the low-order bits, which vary with upstream summation order.
    uniform_expr = f"(pmod(xxhash64({seed}, {pass_index}, CAST(vector AS array<float>)), {2**40}) + 0.5D) / {2**40}"
    scored_points = points.selectExpr(
        "vector", f"weight / -ln({uniform_expr}) AS priority"
    )
    sampled_rows = (
        scored_points.mapInArrow(select_top_per_batch, scored_points.schema)
        .orderBy(F.desc("priority"))
        .take(SAMPLES_PER_PASS)
    )
    return np.array([row.vector for row in sampled_rows if row.priority > 0])


def _select_centres(candidates: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Select up to k centres with greedy k-means++, adding the candidate that minimises the weighted cost each step."""
    distances = squared_distances(candidates, candidates)
    min_distances = np.full(len(candidates), np.inf)
    selected_indices = []
    while len(selected_indices) < k and min_distances.any():
        costs = np.where(
            min_distances > 0, np.minimum(distances, min_distances) @ weights, np.inf
        )
        selected_indices.append(np.flatnonzero(costs <= costs.min() * (1 + 1e-9))[0])
        min_distances = np.minimum(min_distances, distances[selected_indices[-1]])
    return candidates[selected_indices]
