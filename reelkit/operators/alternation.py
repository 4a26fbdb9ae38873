"""Alternating optimization: fit user parameters with movies fixed, then movie parameters with users fixed.

Users and movies are each hashed into blocks, and the block count scales with the number of ratings. Ratings are packed
once and stay partitioned by user block, so fitting users does not shuffle them. Each iteration sends a movie's
parameters once to every user block that rated it. The block returns its partial sums for that movie, or the per-rating
terms if those are smaller. This spreads popular movies across all tasks and keeps rarely rated movies cheap.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from itertools import batched, pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.operators.ratings import USER_KEYS
from reelkit.session import bind_to_session, create_isolated_session
from reelkit.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOVIE = ["movie_id"]

_MIN_ROWS_PER_TASK = 100_000
_MAX_ROWS_PER_TASK = 4_000_000
_ROWS_PER_BATCH, _BATCHES_AT_ONCE = 10_000, 50
_BATCH_ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_NO_BYTE_LIMIT = str(2**31 - 1)
_PACKED_RATINGS_SCHEMA = "block int, ratings binary"
_MESSAGE_SCHEMA = "block int, peer int, numbers binary"


class UpdateRule(Protocol):
    """A model's update equations. Matrices have one row per quantity and one column per rating, user or movie.

    ``known`` names the movie columns used to fit users; ``of_users`` and ``of_movies`` name the fitted columns.
    """

    known: Sequence[str]
    of_users: Sequence[str]
    of_movies: Sequence[str]
    n_terms: int
    n_totals: int

    def fit_users(
        self, raters: np.ndarray, ratings: np.ndarray, movie_params: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the user parameters and per-rating terms for the movie update. May overwrite ``movie_params``."""

    def totals(self, group_ids: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Aggregate per-rating terms into sufficient statistics for each group."""

    def solve(self, counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Solve for the parameters given the rating counts and sufficient statistics."""


@dataclass(frozen=True)
class BlockLayout:
    """Block-partitioned ratings and their routing table.

    ``tiles`` holds the ratings per user block and ``peer`` movie block. ``routes`` maps movie blocks to user blocks.
    """

    tiles: DataFrame
    routes: DataFrame
    n_blocks: int
    key_types: dict[str, str]

    def refit_movies(self, rule: UpdateRule, movies: DataFrame) -> DataFrame:
        """Run one full iteration and materialize ``(movie_id, n_ratings, *rule.of_movies)``."""
        tiles = self.tiles.drop("users", "movie_ids")
        partial_stats = self._meet(
            tiles,
            self._announce(rule, movies),
            lambda local, received: _build_stats_messages(rule, local, received),
            _MESSAGE_SCHEMA,
        )
        schema = self._schema(MOVIE, rule.of_movies)
        fitted = self._meet(
            self.routes,
            partial_stats,
            lambda local, received: _fit_movies(rule, local, received),
            schema,
        )
        return bind_to_session(materialize(fitted), movies.sparkSession)

    def fit_users(self, rule: UpdateRule, movies: DataFrame) -> DataFrame:
        """Run only the user update and materialize ``(user_id, source, n_ratings, *rule.of_users)``."""
        tiles = self.tiles.drop("movie_ids")
        schema = self._schema(USER_KEYS, rule.of_users)
        fitted = self._meet(
            tiles,
            self._announce(rule, movies),
            lambda local, received: _fit_users(rule, local, received),
            schema,
        )
        return bind_to_session(materialize(fitted), movies.sparkSession)

    def _announce(self, rule: UpdateRule, movies: DataFrame) -> DataFrame:
        movie_params = movies.dropna(subset=MOVIE).select(
            _block_id(MOVIE, self.n_blocks), *MOVIE, *rule.known
        )
        movie_params = bind_to_session(movie_params, self.routes.sparkSession)
        routes = self.routes.drop("counts")
        return self._meet(
            routes,
            movie_params,
            lambda local, received: _build_parameter_messages(rule, local, received),
            _MESSAGE_SCHEMA,
        )

    def _meet(
        self, partitioned: DataFrame, incoming: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        shuffled = incoming.repartitionById(self.n_blocks, "block")
        return (
            partitioned.groupBy("block")
            .cogroup(shuffled.groupBy("block"))
            .applyInArrow(func, schema)
        )

    def _schema(self, keys: Sequence[str], fitted: Sequence[str]) -> str:
        fields = [f"{key} {self.key_types[key]}" for key in keys]
        return ", ".join(
            [*fields, "n_ratings bigint", *(f"{name} double" for name in fitted)]
        )


@contextmanager
def laid_out(ratings: DataFrame) -> Iterator[BlockLayout]:
    """Pack materialized ratings into a ``BlockLayout`` that stays cached until the context exits.

    Ratings with a null user or movie key are dropped.
    """
    spark = ratings.sparkSession
    n_ratings = ratings.count()
    dtypes = dict(ratings.dtypes)
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_ratings // _MIN_ROWS_PER_TASK
    )
    n_blocks = max(parallelism, math.ceil(n_ratings / _MAX_ROWS_PER_TASK), 1)
    isolated_spark = create_isolated_session(
        spark,
        {"spark.sql.adaptive.enabled": "false", _BATCH_ROWS_CONF: str(_ROWS_PER_BATCH)},
    )
    block_ratings = ratings.dropna(subset=[*USER_KEYS, *MOVIE]).select(
        _block_id(USER_KEYS, n_blocks), *USER_KEYS, *MOVIE, "rating"
    )
    block_ratings = bind_to_session(block_ratings, isolated_spark).withColumn(
        "peer", _block_id(MOVIE, n_blocks)
    )
    serialized_blocks = block_ratings.mapInArrow(
        _serialize_rating_blocks, _PACKED_RATINGS_SCHEMA
    ).repartitionById(n_blocks, "block")
    user_fields = ", ".join(f"{key}: {dtypes[key]}" for key in USER_KEYS)
    key_fields = (
        f"users array<struct<{user_fields}>>, movie_ids array<{dtypes['movie_id']}>"
    )
    schema = f"block int, peer int, {key_fields}, counts binary, raters binary, ratings binary"
    with ExitStack() as stack:

        def partition_and_cache(df: DataFrame) -> DataFrame:
            cached = (
                df.repartitionById(n_blocks, "block")
                .sortWithinPartitions("block")
                .persist()
            )
            stack.callback(cached.unpersist)
            return cached

        # With a byte limit, Spark recomputes the batch size after every row. Rating rows are too narrow to need one.
        isolated_spark.conf.set(_BATCH_BYTES_SETTING, _NO_BYTE_LIMIT)
        tiles = partition_and_cache(
            serialized_blocks.groupBy("block").applyInArrow(
                lambda received: _build_tiles(_deserialize_rating_blocks(received)),
                schema,
            )
        )
        tiles.count()
        isolated_spark.conf.set(
            _BATCH_BYTES_SETTING, spark.conf.get(_BATCH_BYTES_SETTING)
        )
        routes = partition_and_cache(
            tiles.selectExpr("peer AS block", "block AS peer", "movie_ids", "counts")
        )
        yield BlockLayout(tiles, routes, n_blocks, dtypes)


def fit_alternating(
    movies: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    max_iterations: int,
    has_converged: Callable[[DataFrame, DataFrame], bool] | None = None,
) -> tuple[DataFrame, int]:
    """Refit the materialized ``movies`` until ``has_converged(previous, current)`` or ``max_iterations`` is reached.

    Returns the fitted movies and the number of iterations run.
    """
    iteration = 0
    for iteration in range(1, max_iterations + 1):
        previous, movies = movies, step(movies)
        if has_converged and has_converged(previous, movies):
            break
    return movies, iteration


def _block_id(keys: Sequence[str], n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(n_blocks)).cast("int").alias("block")


def _serialize_rating_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Serialize each chunk of a task's ratings to one row per block, to avoid shuffling and sorting individual rows."""

    def serialize(ratings: pa.Table) -> bytes:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, ratings.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as stream:
            stream.write_table(ratings)
        return sink.getvalue().to_pybytes()

    for chunk in batched(batches, _BATCHES_AT_ONCE):
        ratings = pa.Table.from_batches(chunk).combine_chunks().sort_by("block")
        blocks, counts = np.unique(ratings["block"].to_numpy(), return_counts=True)
        block_slices = (
            ratings[start:end] for start, end in pairwise(_lengths_to_offsets(counts))
        )
        yield pa.record_batch(
            {
                "block": blocks,
                "ratings": pa.array(map(serialize, block_slices), pa.binary()),
            }
        )


def _deserialize_rating_blocks(serialized_blocks: pa.Table) -> pa.Table:
    return pa.concat_tables(
        pa.ipc.open_stream(payload.as_buffer()).read_all()
        for payload in serialized_blocks["ratings"]
    )


def _build_tiles(ratings: pa.Table) -> pa.Table:
    """Group a user block's ratings by peer and movie, dictionary-encoding the users.

    The user dictionary is shared by the block's tiles and stored in consecutive slices across them.
    """
    (user_ids, id_codes), (sources, source_codes) = (
        _dictionary_encode(ratings[key]) for key in USER_KEYS
    )
    users, raters = np.unique(
        id_codes * len(sources) + source_codes, return_inverse=True
    )
    users = pa.StructArray.from_arrays(
        [user_ids.take(users // len(sources)), sources.take(users % len(sources))],
        USER_KEYS,
    )
    movie_ids, movie_codes = _dictionary_encode(ratings["movie_id"])
    sort_keys = ratings["peer"].to_numpy().astype(np.int64) << 32 | movie_codes
    order = np.argsort(sort_keys)
    movie_keys, counts = np.unique(sort_keys, return_counts=True)
    peers, n_movies = np.unique(movie_keys >> 32, return_counts=True)
    movie_offsets = _lengths_to_offsets(n_movies)
    rating_offsets = _lengths_to_offsets(counts)[movie_offsets]
    return pa.table(
        {
            "block": pa.repeat(ratings["block"][0], len(peers)),
            "peer": peers.astype(np.int32),
            "users": pa.ListArray.from_arrays(
                np.arange(len(peers) + 1) * len(users) // len(peers), users
            ),
            "movie_ids": pa.ListArray.from_arrays(
                movie_offsets, movie_ids.take(movie_keys & 0xFFFFFFFF)
            ),
            "counts": _pack_arrays(
                _split_at_offsets(counts.astype(np.int32), movie_offsets)
            ),
            "raters": _pack_arrays(
                _split_at_offsets(raters.astype(np.int32)[order], rating_offsets)
            ),
            "ratings": _pack_arrays(
                _split_at_offsets(
                    ratings["rating"].cast(pa.float64()).to_numpy()[order],
                    rating_offsets,
                )
            ),
        }
    )


def _build_parameter_messages(
    rule: UpdateRule, routes: pa.Table, movies: pa.Table
) -> pa.Table:
    """Build a movie block's message to each user block, containing the parameters of the movies its users rated."""
    routes, movie_params = routes.sort_by("peer"), np.stack(
        [movies[name].to_numpy() for name in rule.known], dtype=float
    )
    return _build_peer_messages(
        routes,
        (
            movie_params.take(indices, axis=1)
            for indices in _movie_indices_by_peer(routes, movies["movie_id"])
        ),
    )


def _build_stats_messages(
    rule: UpdateRule, tiles: pa.Table, messages: pa.Table
) -> pa.Table:
    """Build a user block's message to each movie block.

    A message contains the sums for pre-aggregated movies, followed by the per-rating terms for the rest.
    """

    def build_payload(counts: np.ndarray, terms: np.ndarray) -> np.ndarray:
        is_preaggregated = _should_preaggregate(rule, counts)
        rating_mask = np.repeat(is_preaggregated, counts)
        totals = rule.totals(
            _counts_to_group_ids(counts[is_preaggregated]),
            terms.compress(rating_mask, axis=1),
        )
        return np.concatenate(
            [totals.ravel(), terms.compress(~rating_mask, axis=1).ravel()]
        )

    counts, (_, _, terms) = _unpack_arrays(tiles, "counts", np.int32), _fit_user_block(
        rule, tiles, messages
    )
    return _build_peer_messages(
        tiles,
        map(
            build_payload,
            counts,
            _split_at_offsets(
                terms,
                _lengths_to_offsets([tile_counts.sum() for tile_counts in counts]),
            ),
        ),
    )


def _fit_movies(rule: UpdateRule, routes: pa.Table, messages: pa.Table) -> pa.Table:
    routes = routes.sort_by("peer")
    movie_ids = pc.list_flatten(routes["movie_ids"]).unique().sort()
    n_ratings = np.zeros(len(movie_ids), np.int64)
    totals = np.zeros((len(movie_ids), rule.n_totals))
    peer_stats = (
        _movie_indices_by_peer(routes, movie_ids),
        _unpack_arrays(routes, "counts", np.int32),
        _unpack_arrays(messages, "numbers", float),
    )
    for indices, counts, payload in zip(*peer_stats, strict=True):
        is_preaggregated = _should_preaggregate(rule, counts)
        sums, terms = np.split(payload, [rule.n_totals * is_preaggregated.sum()])
        n_ratings[indices] += counts
        totals[indices[is_preaggregated]] += sums.reshape(rule.n_totals, -1).T
        totals[indices[~is_preaggregated]] += rule.totals(
            _counts_to_group_ids(counts[~is_preaggregated]),
            terms.reshape(rule.n_terms, -1),
        ).T
    fitted = dict(zip(rule.of_movies, rule.solve(n_ratings, totals.T)))
    return pa.table({"movie_id": movie_ids, "n_ratings": n_ratings} | fitted)


def _fit_users(rule: UpdateRule, tiles: pa.Table, messages: pa.Table) -> pa.Table:
    raters, fitted, _ = _fit_user_block(rule, tiles, messages)
    users = pc.list_flatten(
        tiles.select(["peer", "users"]).sort_by("peer")["users"]
    ).flatten()
    return pa.table(
        [*users, np.bincount(raters), *fitted],
        [*USER_KEYS, "n_ratings", *rule.of_users],
    )


def _fit_user_block(
    rule: UpdateRule, tiles: pa.Table, messages: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each rating's user index, followed by the results of ``rule.fit_users``."""
    counts, raters = (
        np.concatenate(_unpack_arrays(tiles, name, np.int32), dtype=np.intp)
        for name in ("counts", "raters")
    )
    movie_params = (
        payload.reshape(len(rule.known), -1)
        for payload in _unpack_arrays(messages, "numbers", float)
    )
    movie_params = np.hstack(list(movie_params)).take(
        _counts_to_group_ids(counts), axis=1
    )
    return raters, *rule.fit_users(
        raters, np.concatenate(_unpack_arrays(tiles, "ratings", float)), movie_params
    )


def _should_preaggregate(rule: UpdateRule, counts: np.ndarray) -> np.ndarray:
    """Return a mask of the movies whose sums take no more space than their per-rating terms."""
    return counts >= rule.n_totals / rule.n_terms


def _dictionary_encode(values: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values and each row's index into them. Sorting keeps indices stable across task retries."""
    distinct = values.unique().sort()
    return distinct, pc.index_in(values, distinct).to_numpy().astype(np.int64)


def _movie_indices_by_peer(
    routes: pa.Table, movie_ids: pa.Array | pa.ChunkedArray
) -> Iterator[np.ndarray]:
    indices = pc.index_in(pc.list_flatten(routes["movie_ids"]), movie_ids).to_numpy()
    return _split_at_offsets(
        indices,
        _lengths_to_offsets(pc.list_value_length(routes["movie_ids"]).to_numpy()),
    )


def _build_peer_messages(table: pa.Table, numbers: Iterable[np.ndarray]) -> pa.Table:
    """Build one message for each of a block's peers, in ascending peer order."""
    return pa.table(
        {
            "block": table["peer"].sort(),
            "peer": table["block"],
            "numbers": _pack_arrays(numbers),
        }
    )


def _pack_arrays(arrays: Iterable[np.ndarray]) -> pa.Array:
    return pa.array([array.tobytes() for array in arrays], pa.binary())


def _unpack_arrays(table: pa.Table, column: str, dtype: type) -> list[np.ndarray]:
    """Return zero-copy views of a packed column, in ascending peer order."""
    return [
        np.frombuffer(table[column][row].as_buffer(), dtype)
        for row in np.argsort(table["peer"].to_numpy())
    ]


def _split_at_offsets(values: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    return (values[..., start:end] for start, end in pairwise(offsets))


def _lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(counts)), counts)
