"""Weighted points on Spark, and the aggregation passes used for k-means and silhouette scores.

Each pass handles any number of groupings at once, so comparing six values of k takes no more scans
than fitting one. Tasks pre-aggregate their batches with numpy, and Spark combines the partial sums.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.operators.frames import collect_bounded
from reelkit.operators.kernels import (
    as_matrix,
    group_sums,
    assign_labels,
    squared_distances,
)
from reelkit.session import bind_to_session, create_isolated_session
from reelkit.sources.scratch import materialize

MAX_SUMMARY_VALUES = 1_000_000

_FILES_PER_REDUCER = 32

Grouping = str | np.ndarray
"""Either the name of a label column, or an array of centres, with each point assigned to the nearest."""


@dataclass(frozen=True)
class GroupStats:
    """Statistics for the non-empty groups of one grouping. Spread is the mean squared distance to the group's mean."""

    labels: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    spreads: np.ndarray

    @classmethod
    def from_sums(cls, labels: np.ndarray, sums: np.ndarray) -> GroupStats:
        """Build statistics from each group's weight, sum of squared norms and coordinate sums, in that order."""
        sizes = sums[:, 0]
        means = sums[:, 2:] / sizes[:, None]
        return cls(
            labels,
            sizes,
            means,
            np.maximum(sums[:, 1] / sizes - (means**2).sum(axis=1), 0),
        )


@contextmanager
def distinct_points(
    df: DataFrame, vector_column: str = "features", label_columns: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Deduplicate vectors into ``(vector, *label_columns, weight)`` rows, cached for the duration of the block.

    Hand-engineered features have low cardinality, so this table stops growing long before the
    catalog does. Labels of any type are replaced by 64-bit hashes.
    """
    hashed_labels = (F.xxhash64(name).alias(name) for name in label_columns)
    points = df.select(
        F.col(vector_column).cast("array<double>").alias("vector"), *hashed_labels
    )
    points = materialize(
        points.groupBy(points.columns).agg(F.count("*").cast("double").alias("weight"))
    )
    # Each pass shuffles only a few sums per task, so a static plan with few shuffle partitions is faster than AQE.
    shuffle_partitions = len(points.inputFiles()) // _FILES_PER_REDUCER + 1
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
    }
    points = bind_to_session(
        points, create_isolated_session(df.sparkSession, settings)
    ).persist()
    try:
        yield points
    finally:
        points.unpersist()


def summarise_groups(
    points: DataFrame, groupings: Sequence[Grouping]
) -> list[GroupStats]:
    """Compute group sizes, means and spreads for all groupings in one pass. Returns an empty list for empty input."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            vectors = as_matrix(batch["vector"])
            terms = np.column_stack(
                [np.ones(len(vectors)), (vectors**2).sum(axis=1), vectors]
            )
            terms *= batch["weight"].to_numpy()[:, None]
            for index, grouping in enumerate(groupings):
                labels, sums = group_sums(
                    assign_labels(batch, vectors, grouping), terms
                )
                group_indices, term_indices = np.indices(sums.shape).reshape(2, -1)
                yield pa.record_batch(
                    {
                        "grouping": np.full(sums.size, index),
                        "label": labels[group_indices],
                        "term": term_indices,
                        "value": sums.ravel(),
                    }
                )

    totals = (
        points.mapInArrow(
            compute_partial_sums,
            "grouping bigint, label bigint, term bigint, value double",
        )
        .groupBy("grouping", "label", "term")
        .sum("value")
    )
    sums: dict[int, dict[int, list[float]]] = {}
    for grouping, label, _, value in sorted(
        collect_bounded(totals, MAX_SUMMARY_VALUES, "group statistics")
    ):
        sums.setdefault(grouping, {}).setdefault(label, []).append(value)
    return [
        GroupStats.from_sums(np.array(list(groups)), np.array(list(groups.values())))
        for groups in sums.values()
    ]


def compute_silhouettes(
    points: DataFrame, groupings: Sequence[Grouping], summaries: Sequence[GroupStats]
) -> list[float | None]:
    """Compute each grouping's exact mean silhouette on squared distance, or ``None`` if it has fewer than two groups.

    A point's mean squared distance to a group is its squared distance to the group's mean plus the
    group's spread, so no pairwise comparison of points is needed.
    """
    scorable = [
        (index, grouping, stats.labels, stats.sizes, stats.means, stats.spreads)
        for index, (grouping, stats) in enumerate(zip(groupings, summaries))
        if len(stats.labels) > 1
    ]

    def compute_partial_means(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            vectors = as_matrix(batch["vector"])
            rows = np.arange(len(batch))
            for index, grouping, labels, sizes, means, spreads in scorable:
                group_indices = np.searchsorted(
                    labels, assign_labels(batch, vectors, grouping)
                )
                distances = squared_distances(vectors, means) + spreads
                within = (
                    distances[rows, group_indices]
                    * sizes[group_indices]
                    / np.maximum(sizes[group_indices] - 1, 1)
                )
                distances[rows, group_indices] = np.inf
                between = distances.min(axis=1)
                nonzero_mask = (sizes[group_indices] > 1) & (within != between)
                scores = np.divide(
                    between - within,
                    np.maximum(within, between),
                    out=np.zeros(len(rows)),
                    where=nonzero_mask,
                )
                yield pa.record_batch(
                    {
                        "grouping": [index],
                        "part": [scores @ batch["weight"].to_numpy() / sizes.sum()],
                    }
                )

    partial_means = points.mapInArrow(
        compute_partial_means, "grouping bigint, part double"
    )
    # Floating-point error depends on task completion order, so round to give identical groupings the same score.
    totals = partial_means.groupBy("grouping").agg(F.expr("round(sum(part), 12)"))
    means = dict(collect_bounded(totals, len(groupings), "groupings"))
    return [means.get(index) for index in range(len(groupings))]
