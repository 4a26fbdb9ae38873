"""Cluster model that assigns each vector to its nearest centre."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from reelkit import schemas
from reelkit.functions.expressions import constant_expr
from reelkit.functions.vectors import squared_distance
from reelkit.operators.frames import collect_bounded, create_small_df

MAX_CENTRES = 10_000


@dataclass(frozen=True)
class ClusterCentres:
    """Cluster centre ids in ascending order, with one row of ``coordinates`` per id."""

    ids: tuple[int, ...]
    coordinates: np.ndarray

    @classmethod
    def numbered(cls, coordinates: np.ndarray) -> ClusterCentres:
        """Create centres with sequential ids starting at 0."""
        return cls(tuple(range(len(coordinates))), coordinates)

    @classmethod
    def from_frame(cls, df: DataFrame, num_features: int) -> ClusterCentres:
        """Load ``(centre_id, coordinates)`` rows as centres with ``num_features`` dimensions.

        Supplied centres may be ragged: missing, null and non-finite values become 0, and extra values are ignored.
        """
        rows = sorted(
            collect_bounded(df, MAX_CENTRES, "cluster centres"),
            key=lambda row: row.centre_id,
        )
        coordinates = np.zeros((len(rows), num_features))
        for centre, row in zip(coordinates, rows):
            values = np.array(row.coordinates[:num_features], dtype=float)
            centre[: len(values)] = np.where(np.isfinite(values), values, 0.0)
        return cls(tuple(row.centre_id for row in rows), coordinates)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame with the schema that ``from_frame`` expects."""
        return create_small_df(spark, self._rows(), schemas.CENTRES)

    def assign(self, df: DataFrame, vector_column: str = "features") -> DataFrame:
        """Add each vector's nearest ``centre``, its ``cluster`` id and the ``sq_distance`` to it.

        Ties are broken by the smallest id. This is a plain projection, so it also works on streaming DataFrames.
        """
        centres = constant_expr(self._rows(), f"array<struct<{schemas.CENTRES}>>")
        distance = squared_distance(vector_column, "candidate.coordinates")
        assignment = f"struct({distance} AS sq_distance, candidate.centre_id AS cluster, candidate.coordinates AS centre)"
        return df.selectExpr(
            "*",
            f"inline(array(array_min(transform({centres}, candidate -> {assignment}))))",
        )

    def _rows(self) -> list[dict]:
        return [
            {"centre_id": key, "coordinates": values}
            for key, values in zip(self.ids, self.coordinates.tolist())
        ]
