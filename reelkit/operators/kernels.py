"""NumPy vector routines that run on executors, one Arrow batch at a time."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length vectors to a matrix with one row per vector."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances with shape (points, centres). Direct subtraction keeps tied distances equal."""
    distances = np.empty((len(centres), len(points)))
    for row, centre in zip(distances, centres):
        diffs = points - centre
        np.einsum("ij,ij->i", diffs, diffs, out=row)
    return distances.T


def group_sums(labels: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct labels and the column sums of ``values`` for each label."""
    order = np.argsort(labels, kind="stable")
    unique_labels, start_indices = np.unique(labels[order], return_index=True)
    return unique_labels, np.add.reduceat(values[order], start_indices)


def assign_labels(
    batch: pa.RecordBatch, points: np.ndarray, column_or_centres: str | np.ndarray
) -> np.ndarray:
    """Label each point with its value in the named column, or with the index of its nearest centre."""
    if isinstance(column_or_centres, str):
        return batch[column_or_centres].to_numpy(zero_copy_only=False)
    return squared_distances(points, column_or_centres).argmin(axis=1)
