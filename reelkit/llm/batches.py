"""Vectorised utilities for Arrow text batches: byte access, tokenisation and hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

Batch = TypeVar("Batch")

BATCH_BYTES = 3 << 20
SLICE_BYTES = 1 << 18

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_HASH_BASE = 0x9E3779B97F4A7C15


def build_byte_mask(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the byte values in ``members``."""
    return np.isin(np.arange(256), list(members))


NOT_SPACE = ~build_byte_mask(b" \t\n\v\f\r")
_ALPHANUMERIC_OR_NON_ASCII = build_byte_mask(
    bytes(value for value in range(256) if value > 127 or chr(value).isalnum())
)
# (UTF-8 prefix, byte length) of characters treated as symbols, not letters: Latin-1 symbols, U+2000 to U+2FFF, emoji.
_MULTIBYTE_SYMBOL_PREFIXES = ((b"\xc2", 2), (b"\xe2", 3), (b"\xf0\x9f", 4))


@dataclass(frozen=True)
class Spans:
    """Ordered byte ranges. The spans of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return offsets_to_group_ids(self.bounds)


@dataclass(frozen=True)
class TextBytes:
    """The concatenated UTF-8 bytes of a batch of texts. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBytes:
        """Create a view of a string or binary array, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets_buffer, data = texts.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __getitem__(self, rows: slice) -> TextBytes:
        offsets = self.bounds[rows.start : rows.stop + 1]
        return TextBytes(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def slices(self, size: int = SLICE_BYTES) -> Iterator[slice]:
        """Yield row slices of about ``size`` bytes, with a fixed overhead per row so that empty texts count too."""
        return iter_group_slices(self.bounds + 64 * np.arange(len(self.bounds)), size)

    def words(self) -> Spans:
        """Return the spans of tokens delimited by ASCII whitespace."""
        return self._runs(NOT_SPACE[self.data])

    def bare_words(self) -> Spans:
        """Return the spans of alphanumeric tokens."""
        is_word_byte = _ALPHANUMERIC_OR_NON_ASCII[self.data]
        for prefix, length in _MULTIBYTE_SYMBOL_PREFIXES:
            symbol_starts = np.flatnonzero(self.data == prefix[0])
            symbol_starts = symbol_starts[
                self.data.take(symbol_starts + len(prefix) - 1, mode="clip")
                == prefix[-1]
            ]
            is_word_byte.put(
                symbol_starts[:, None] + np.arange(length), False, mode="clip"
            )
        return self._runs(is_word_byte)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return position-independent 64-bit hashes of the given byte ranges, which must be in order.

        Each hash is derived from two polynomial prefix sums, which are computed in chunks to bound memory use.
        """
        raw_hashes = np.empty(len(starts), np.uint64)
        for chunk in iter_group_slices(np.append(starts, ends[-1:]), SLICE_BYTES):
            low = starts[chunk] - starts[chunk.start]
            high = ends[chunk] - starts[chunk.start]
            sums = np.zeros(high[-1] + 1, np.uint64)
            np.cumsum(
                _powers(_HASH_BASE, high[-1])
                * self.data[starts[chunk.start] :][: high[-1]],
                out=sums[1:],
            )
            raw_hashes[chunk] = (sums[high] - sums[low]) * _powers(
                pow(_HASH_BASE, -1, 2**64), high[-1] + 1
            )[low]
        return mix64(raw_hashes + ((ends - starts) << 40).view(np.uint64))

    def _runs(self, mask: np.ndarray) -> Spans:
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert group lengths to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_by_group(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each group along the first axis. Empty groups sum to zero."""
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return totals


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per group."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and the offsets of a list array. Null lists are treated as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length columns into an Arrow struct array."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def find_sorted(
    sorted_hashes: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``hashes`` found in a small sorted array, and their first positions in that array."""
    prefilter = np.zeros(1 << 18, bool)
    prefilter[sorted_hashes >> 46] = True
    candidates = np.flatnonzero(prefilter[(hashes >> 46).view(np.int64)])
    positions = np.searchsorted(sorted_hashes, hashes[candidates])
    found = sorted_hashes.take(positions, mode="clip") == hashes[candidates]
    return candidates[found], positions[found]


def iter_group_slices(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Yield slices of consecutive groups totalling at most ``size`` elements. An oversized group gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1, start + 1
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``size`` bytes, keeping intermediate arrays small regardless of batch size."""
    return TextBytes.of(texts).slices(size)


def iter_and_release_memory(batches: Iterator[Batch]) -> Iterator[Batch]:
    """Yield a task's batches, then release unused memory so that a reused worker does not stay at peak usage."""
    yield from batches
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    Spark's default suits short rows. With documents, off-heap buffers take hundreds of megabytes per executor.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column,
    return_type: str,
    size: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of whole texts in an Arrow UDF, producing one ``return_type`` value per text."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_and_release_memory(batches):
            yield from (func(texts[rows]) for rows in iter_text_slices(texts, size))

    return F.arrow_udf(map_batches, return_type)(
        F.coalesce(text.cast("string"), F.lit(""))
    )


def _powers(base: int, count: int) -> np.ndarray:
    """Compute the first ``count`` powers of ``base`` modulo 2^64 as the outer product of two small tables."""
    low = np.cumprod(np.array([1] + [base] * 511, np.uint64))
    high = np.cumprod(
        np.array([1] + [pow(base, 512, 2**64)] * (count // 512), np.uint64)
    )
    return np.outer(high, low).ravel()[:count]
