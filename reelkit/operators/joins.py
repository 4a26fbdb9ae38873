"""Joins that handle data skew, where a hot key such as a popular movie accounts for a large share of the rows."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.operators.frames import (
    is_broadcastable,
    materialize_if_needed,
    requires_shuffle,
    unique_column_name,
)
from reelkit.session import shuffle_partitions
from reelkit.sources.scratch import materialize

SAMPLE_FRACTION = 0.01
SALTS_PER_PARTITION = 8


@dataclass(frozen=True)
class Salting:
    """The number of salt buckets for each hot join key, and the name of the salt column.

    ``hot`` is keyed by join key hash. Both sides cast to the data types in ``keys`` before hashing.
    """

    keys: Mapping[str, str]
    hot: Mapping[int, int]
    column: str

    @classmethod
    def measure(cls, facts: DataFrame, keys: Sequence[str]) -> Salting:
        """Find keys that would fill over half a partition and allocate salt buckets in proportion to row count.

        There are at most twice as many hot keys as partitions. Sampling only affects partitioning: a key
        that is missed or sampled only once is still joined correctly.
        """
        num_partitions = shuffle_partitions(facts.sparkSession)
        sample = facts.select(F.xxhash64(*keys).alias("key")).sample(
            SAMPLE_FRACTION, seed=0
        )
        counts = dict(
            sample.rollup("key")
            .count()
            .orderBy(F.desc("count"))
            .take(2 * num_partitions + 1)
        )
        total = counts.pop(None, 0)
        hot_keys = {
            key: 2
            ** math.ceil(
                math.log2(SALTS_PER_PARTITION * num_partitions * count / total)
            )
            for key, count in counts.items()
            if count > max(total / (2 * num_partitions), 1)
        }
        return cls(
            {key: facts.schema[key].dataType.simpleString() for key in keys},
            hot_keys,
            unique_column_name(facts, "_slice"),
        )

    @property
    def join_keys(self) -> list[str]:
        """The join key columns, including the salt column if there are hot keys."""
        return [*self.keys, self.column] if self.hot else list(self.keys)

    def scatter(self, facts: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        The salt is a deterministic hash of the row and its input partition id, independent of row order, so a
        retried task assigns each row to the same bucket.
        """
        if not self.hot:
            return facts
        hashable_cols = [
            facts[index]
            for index, (_, dtype) in enumerate(facts.dtypes)
            if "map<" not in dtype
        ]
        num_buckets = self._slices()
        salt = F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), num_buckets)
        return facts.withColumn(self.column, F.when(num_buckets > 1, salt).otherwise(0))

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row across all of its key's salt buckets."""
        if not self.hot:
            return lookup
        return lookup.withColumn(
            self.column, F.explode(F.sequence(F.lit(0), self._slices() - 1))
        )

    def _slices(self) -> Column:
        """Return each key's salt bucket count. Counts are powers of two, so a few hash sets cover all hot keys."""
        keys_by_count = defaultdict(list)
        for key, num_buckets in self.hot.items():
            keys_by_count[num_buckets].append(f"{key}L")
        cast_keys = ", ".join(
            f"try_cast(`{name}` AS {dtype})" for name, dtype in self.keys.items()
        )
        cases = (
            f"WHEN xxhash64({cast_keys}) IN ({', '.join(keys)}) THEN {count}"
            for count, keys in keys_by_count.items()
        )
        return F.expr(f"CASE {' '.join(cases)} ELSE 1 END")


def join_lookup(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large fact table to a smaller lookup table that may still grow with the data.

    The lookup is broadcast if it is small enough. Otherwise both sides are shuffled and the hot keys of ``facts``
    are salted. If computing ``facts`` requires a shuffle, it is materialized first so sampling does not repeat it.
    ``how`` is one of inner, left, left_semi and left_anti.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how in ("left_semi", "left_anti") and not is_broadcastable(lookup):
        lookup = lookup.select(*keys).distinct()
    lookup = materialize_if_needed(lookup)
    if is_broadcastable(lookup):
        return facts.join(F.broadcast(lookup), keys, how)
    if requires_shuffle(facts):
        facts = materialize(facts)
    salting = Salting.measure(facts, keys)
    return (
        salting.scatter(facts)
        .join(salting.replicate(lookup), salting.join_keys, how)
        .drop(salting.column)
    )
