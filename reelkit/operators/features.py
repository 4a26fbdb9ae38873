"""Feature model that encodes sentiment, release year and main category as a standardised vector."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.functions.expressions import constant_expr
from reelkit.functions.vectors import (
    assemble_vector,
    encode_cyclic_year,
    one_hot,
    standardize,
)
from reelkit.operators.frames import (
    collect_bounded,
    prevent_filter_pushdown,
    create_small_df,
)

NUMERIC_SLOTS = dict(
    zip(
        ("compound", "year_sin", "year_cos"),
        ("compound", *encode_cyclic_year("release_year")),
    )
)
MAX_SLOTS = 1_000
_SCHEMA = (
    "slot int, slot_name string, n_titles bigint, slot_mean double, slot_stddev double"
)


@dataclass(frozen=True, order=True)
class Slot:
    """One position in the feature vector, with the mean and sample standard deviation of its raw values."""

    slot: int
    slot_name: str
    n_titles: int
    slot_mean: float
    slot_stddev: float


@dataclass(frozen=True)
class FeatureModel:
    """Three numeric slots followed by a one-hot slot per main category, in descending order of frequency.

    Input titles must have non-null ``compound``, ``release_year`` and ``main_cat`` columns.
    """

    slots: tuple[Slot, ...]

    @classmethod
    def fit(cls, titles: DataFrame) -> FeatureModel:
        """Fit the category order and scaling statistics in a single pass over the titles."""
        raw = titles.selectExpr(
            "main_cat", *(f"{expr} AS {name}" for name, expr in NUMERIC_SLOTS.items())
        )
        moments = [
            F.expr(
                f"struct(avg({name}), if(min({name}) < max({name}), stddev_samp({name}), 0D)) AS {name}"
            )
            for name in NUMERIC_SLOTS
        ]
        summary = raw.rollup("main_cat").agg(F.count("*").alias("n"), *moments)
        groups = {
            row.main_cat: row
            for row in collect_bounded(summary, MAX_SLOTS, "main categories")
        }
        if not groups:
            return cls(())
        overall = groups.pop(None)
        slot_stats = [(name, overall.n, *overall[name]) for name in NUMERIC_SLOTS]
        for group in sorted(groups.values(), key=lambda row: (-row.n, row.main_cat)):
            slot_stats.append(
                (group.main_cat, group.n, *_indicator_moments(group.n, overall.n))
            )
        return cls(tuple(Slot(index, *stats) for index, stats in enumerate(slot_stats)))

    @classmethod
    def from_frame(cls, df: DataFrame) -> FeatureModel:
        """Load a model from a DataFrame produced by ``to_frame``."""
        return cls(
            tuple(
                sorted(
                    Slot(**row.asDict())
                    for row in collect_bounded(df, MAX_SLOTS, "feature slots")
                )
            )
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame with one row per slot."""
        return create_small_df(spark, map(asdict, self.slots), _SCHEMA)

    @property
    def category_slots(self) -> tuple[Slot, ...]:
        """The slots that one-hot encode the main category."""
        return self.slots[len(NUMERIC_SLOTS) :]

    def is_unseen(self) -> Column:
        """Return whether a title's category was absent when the model was fitted."""
        return ~F.col("main_cat").isin([slot.slot_name for slot in self.category_slots])

    def transform(self, titles: DataFrame) -> DataFrame:
        """Add ``features``. An unseen category is one-hot encoded as all zeros before scaling."""
        raw = [
            *NUMERIC_SLOTS.values(),
            *one_hot("main_cat", [slot.slot_name for slot in self.category_slots]),
        ]
        scaled = [
            standardize(expr, slot.slot_mean, slot.slot_stddev)
            for expr, slot in zip(raw, self.slots)
        ]
        return titles.withColumn("features", F.expr(assemble_vector(scaled)))

    def flatten(self, encoded: DataFrame) -> DataFrame:
        """Explode ``features`` into one row per title and slot, with ``slot``, ``slot_name`` and ``feature``."""
        slot_names = constant_expr(
            [slot.slot_name for slot in self.slots], "array<string>"
        )
        exploded = prevent_filter_pushdown(encoded, ["features"]).selectExpr(
            "*", "posexplode(features) AS (slot, feature)"
        )
        return exploded.drop("features").withColumn(
            "slot_name", F.expr(f"{slot_names}[slot]")
        )


def _indicator_moments(num_ones: int, total: int) -> tuple[float, float]:
    """Return the mean and sample standard deviation of ``total`` binary values, ``num_ones`` of which are 1."""
    variance = (
        num_ones * (total - num_ones) / (total * (total - 1))
        if num_ones < total
        else 0.0
    )
    return num_ones / total, math.sqrt(variance)
