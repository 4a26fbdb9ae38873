"""Exact nearest neighbours in feature space, for more-like-this lists, without comparing all pairs.

The squared distance between two titles covers three numeric features, plus a fixed term if their categories differ.

1. Titles with identical vectors form one point, which keeps at most as many representatives as a list can hold.
2. A Z-order sort places nearby points together, giving each point a full list of approximate neighbours. The
   distance to the farthest of those is an upper bound on its search radius.
3. Each point searches the few cells that its radius overlaps, in a grid sized to that radius. Dense
   and sparse regions therefore both yield a short list of candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from reelkit.functions.expressions import constant_expr
from reelkit.operators.features import FeatureModel
from reelkit.operators.joins import join_lookup
from reelkit.operators.ordering import top_per_group
from reelkit.sources.scratch import materialize

_AXES = ("x", "y", "z")
_POINT_COLUMNS = [*_AXES, "category"]
_STRETCH = 128
# A grid cell has side length 2**level. The coarsest cell is wider than any z-score.
_FINEST_LEVEL, _COARSEST_LEVEL = -12, 40
_SORT_LEVELS = range(1, -9, -1)
_EPSILON = 1e-12


def similar_titles(features: DataFrame, model: FeatureModel, n: int = 10) -> DataFrame:
    """Return each title's ``n`` nearest neighbours as ``(item_id, neighbour_rank, neighbour_id, sq_distance)``."""
    category_names = constant_expr(
        [slot.slot_name for slot in model.category_slots], "array<string>"
    )
    coordinates = (
        f"get(features, {slot}) AS {axis}" for slot, axis in enumerate(_AXES)
    )
    titles = features.selectExpr(
        "item_id",
        *coordinates,
        f"int(array_position({category_names}, main_cat)) - 1 AS category",
    )
    # Fetch one extra neighbour per point, since the results may include the title itself.
    k = n + 1
    category_distances = _category_distances(model)
    representatives = top_per_group(titles, _POINT_COLUMNS, ["item_id"], k, "copy")
    points = materialize(
        _with_search_radius(
            _sort_by_z_order(representatives, model, k), category_distances, k
        )
    )
    nearest = top_per_group(
        _candidates(points, category_distances),
        _POINT_COLUMNS,
        ["sq_distance", "neighbour_id"],
        k,
        "place",
    )
    neighbour_lists = nearest.groupBy(*_POINT_COLUMNS).agg(
        F.sort_array(F.collect_list(F.struct("sq_distance", "neighbour_id"))).alias(
            "nearest"
        )
    )
    neighbours = F.slice(
        F.filter("nearest", lambda entry: entry["neighbour_id"] != F.col("item_id")),
        1,
        n,
    )
    return (
        join_lookup(titles, neighbour_lists, _POINT_COLUMNS)
        .select("item_id", F.posexplode(neighbours).alias("place", "entry"))
        .selectExpr(
            "item_id",
            "place + 1 AS neighbour_rank",
            "entry.neighbour_id",
            "entry.sq_distance",
        )
    )


def _category_distances(model: FeatureModel) -> np.ndarray:
    """Return the squared distance contributed by the category features, for each pair of categories."""
    inverse_variances = np.array(
        [
            slot.slot_stddev**-2 if slot.slot_stddev else 0.0
            for slot in model.category_slots
        ]
    )
    return np.add.outer(inverse_variances, inverse_variances) * (
        1 - np.eye(len(inverse_variances))
    )


def _sort_by_z_order(titles: DataFrame, model: FeatureModel, k: int) -> DataFrame:
    """Sort by category and then along a Z-order curve.

    A category with fewer than ``k`` titles is sorted together with the largest category, which is its nearest.
    """
    n_large_categories = sum(slot.n_titles >= k for slot in model.category_slots)
    cells = ", ".join(
        f"floor({axis} / {2.0**level}D)" for level in _SORT_LEVELS for axis in _AXES
    )
    return titles.orderBy(
        F.expr(f"if(category < {n_large_categories}, category, 0)"),
        F.expr(f"array({cells})"),
        *_AXES,
    )


def _with_search_radius(
    titles: DataFrame, category_distances: np.ndarray, k: int
) -> DataFrame:
    """Add ``sq_radius``, a squared search radius guaranteed to contain the ``k`` nearest titles."""

    def compute_sq_radii(window: pa.RecordBatch) -> np.ndarray:
        if len(window) < k:
            return np.full(len(window), np.inf)
        categories = window["category"].to_numpy()
        distances = category_distances[categories][:, categories]
        for values in (window[axis].to_numpy() for axis in _AXES):
            distances += np.subtract.outer(values, values) ** 2
        return (
            np.partition(distances, k - 1, axis=1)[:, k - 1] * (1 + _EPSILON) + _EPSILON
        )

    def append_sq_radius(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookback: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            sq_radii = []
            for start in range(0, len(batch), _STRETCH):
                chunk = batch.slice(start, _STRETCH)
                window = pa.concat_batches([*lookback, chunk])
                sq_radii.append(compute_sq_radii(window)[-len(chunk) :])
                lookback = [window[-2 * k :]]
            yield batch.append_column("sq_radius", pa.array(np.concatenate(sq_radii)))

    return titles.mapInArrow(
        append_sq_radius,
        StructType([*titles.schema, StructField("sq_radius", DoubleType())]),
    )


def _grid_cell(coordinate: str) -> Column:
    return F.expr(f"floor(({coordinate}) / pow(2, level))")


def _candidates(points: DataFrame, category_distances: np.ndarray) -> DataFrame:
    """Return every representative within each point's search radius."""
    category_distances_sql = f"{constant_expr(category_distances.tolist(), 'array<array<double>>')}[category]"
    queries = (
        points.filter("copy = 1")
        .selectExpr(
            *_POINT_COLUMNS,
            "sq_radius",
            f"posexplode({category_distances_sql}) AS (searched, gap)",
        )
        .filter("gap <= sq_radius")
        .withColumn(
            "reach",
            F.expr(f"least(sqrt(sq_radius - gap), pow(2, {_COARSEST_LEVEL - 1}))"),
        )
        .withColumn(
            "level", F.expr(f"greatest(ceil(log2(2 * reach)), {_FINEST_LEVEL})")
        )
    )
    coordinates = (f"{axis} AS other_{axis}" for axis in _AXES)
    targets = points.selectExpr(
        "item_id AS neighbour_id", "category AS searched", *coordinates
    )
    targets = join_lookup(
        targets, queries.select("searched", "level").distinct(), "searched"
    )
    for axis in _AXES:
        cell_range = F.sequence(
            _grid_cell(f"{axis} - reach"), _grid_cell(f"{axis} + reach")
        )
        queries = queries.withColumn(f"cell_{axis}", F.explode(cell_range))
        targets = targets.withColumn(f"cell_{axis}", _grid_cell(f"other_{axis}"))
    distance_sql = " + ".join(
        f"({axis} - other_{axis}) * ({axis} - other_{axis})" for axis in _AXES
    )
    # Force a sort-merge join: the planner underestimates the fan-out from the cells and must not broadcast these rows.
    return (
        queries.join(
            targets.hint("merge"),
            [*(f"cell_{axis}" for axis in _AXES), "searched", "level"],
        )
        .withColumn("sq_distance", F.expr(f"{distance_sql} + gap"))
        .filter("sq_distance <= sq_radius")
        .select(*_POINT_COLUMNS, "neighbour_id", "sq_distance")
    )
