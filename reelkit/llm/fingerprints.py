"""Similarity digests from statistically improbable features (Roussev, "Data Fingerprinting with Similarity Digests").

Every 64-byte window of a text is ranked by the rarity of its entropy. A window that is the rarest in enough of its
neighbourhoods is selected as a feature, regardless of where the passage occurs. Features are inserted into a chain of
small Bloom filters, and the similarity of two digests is the overlap of their filters beyond that expected by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.llm.batches import (
    TextBytes,
    lengths_to_offsets,
    sum_by_group,
    map_texts,
    offsets_to_group_ids,
    concat_ranges,
    mix64,
    iter_group_slices,
)
from reelkit.llm.corpus import text_or_empty

WINDOW = 64
MIN_POPULARITY = 16
FILTER_BITS = 2_048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5
# Entropy is scaled from 0 to 1000. Windows outside this range are padding or tables, which can occur in any file.
USABLE_ENTROPY = range(101, 991)

_UNUSABLE_ENTROPY = 1_023
_POSITION_BITS = 18
_STRETCH = 1 << (_POSITION_BITS - 1)
_PAIR_BATCH_SIZE = 1 << 14
# Entropy a window loses from one more occurrence of a byte, indexed by the byte's current count, in units of 1/1024.
_COUNTS = np.arange(WINDOW + 1)
_ENTROPY_LOSS = np.diff(
    np.rint(_COUNTS * np.log2(_COUNTS.clip(1)) * 1_024_000 / (6 * WINDOW))
).astype(np.int32)


def compute_entropy_ranks(docs: DataFrame) -> np.ndarray:
    """Rank entropy values (0 to 1000) by their window count in the corpus, rarest first, breaking ties by entropy.

    Digests are only comparable if they were built with the same ranks, so persist the ranks with any stored digests.
    """

    def compute_histogram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_UNUSABLE_ENTROPY + 1, np.int64)
        for batch in batches:
            for _, entropies in _window_entropies(TextBytes.of(batch["text"])):
                counts += np.bincount(entropies[WINDOW:-WINDOW], minlength=len(counts))
        yield pa.record_batch(
            {"entropy": np.flatnonzero(counts), "windows": counts[counts > 0]}
        )

    partial_counts = docs.select(text_or_empty()).mapInArrow(
        compute_histogram, "entropy bigint, windows bigint"
    )
    window_counts = dict(partial_counts.groupBy("entropy").sum("windows").collect())
    ranks = np.full(_UNUSABLE_ENTROPY + 1, _UNUSABLE_ENTROPY, np.int32)
    ranks[sorted(USABLE_ENTROPY, key=lambda entropy: window_counts.get(entropy, 0))] = (
        range(len(USABLE_ENTROPY))
    )
    return ranks


def similarity_digest(text: Column, rarity: np.ndarray) -> Column:
    """Return a text's chain of Bloom filters as bytes. Equal texts have equal digests.

    A text that is too short or too uniform to yield features is hashed whole as a single feature, so it only matches
    itself. A null or empty text has an empty digest.
    """
    return map_texts(partial(digests, rarity=rarity), text, "binary")


def digest_similarity(left: Column, right: Column) -> Column:
    """Score the overlap of two digests from 0 to 1. The score is symmetric, and 1 for equal digests.

    A null digest is treated as empty. An empty digest only matches another empty digest.
    """

    def compare(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        return pa.array(
            compare_digests(left_digests.fill_null(b""), right_digests.fill_null(b""))
        )

    return F.arrow_udf(compare, "double")(left, right)


def fingerprint_documents(docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """Add or replace the ``fingerprint`` column with the ``similarity_digest`` of the text.

    The digest is empty for a null or empty text, and grows with text length. Ties between equally rare windows go to
    the first, so duplicate rows get equal digests. An empty corpus returns no rows.
    """
    return docs.withColumn("fingerprint", similarity_digest(text_or_empty(), rarity))


def select_feature_positions(texts: TextBytes, rarity: np.ndarray) -> np.ndarray:
    """Return the start offsets of windows that are the rarest (leftmost on ties) in enough runs of 64 windows."""
    positions = [np.empty(0, np.int64)]
    for start, entropies in _window_entropies(texts):
        ranks = rarity[entropies]
        rolling_min = ranks << _POSITION_BITS | np.arange(len(ranks), dtype=np.int32)
        width = 1
        while width < WINDOW:
            rolling_min = np.minimum(rolling_min[:-width], rolling_min[width:])
            width = 2 * width
        popularity = np.bincount(
            rolling_min & (1 << _POSITION_BITS) - 1, minlength=len(ranks)
        )
        is_feature = (popularity >= MIN_POPULARITY) & (ranks != _UNUSABLE_ENTROPY)
        positions.append(start + np.flatnonzero(is_feature[WINDOW:-WINDOW]))
    return np.concatenate(positions)


def digests(texts: pa.Array, rarity: np.ndarray) -> pa.Array:
    """Compute the similarity digest of each text."""
    text_ids, hashes = _distinct_features(TextBytes.of(texts), rarity)
    n_features = np.bincount(text_ids, minlength=len(texts))
    offsets = lengths_to_offsets(-(-n_features // FEATURES_PER_FILTER))
    filter_ids = (
        offsets[text_ids]
        + (np.arange(len(text_ids)) - lengths_to_offsets(n_features)[text_ids])
        // FEATURES_PER_FILTER
    )
    bits = np.zeros((offsets[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, positions = np.divmod(hashes, FILTER_BITS)
        bits[filter_ids, positions] = True
    return pa.array(
        [
            chain.tobytes()
            for chain in np.split(np.packbits(bits, axis=1), offsets[1:-1])
        ],
        pa.binary(),
    )


def compare_digests(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Score each digest pair: the bits each filter shares with its best match in the other, divided by all set bits."""
    (left_filters, left_offsets), (right_filters, right_offsets) = _unpack_filters(
        left
    ), _unpack_filters(right)
    left_bits = _count_set_bits(left_filters)
    right_bits = _count_set_bits(right_filters)
    left_overlap = np.zeros(len(left_filters))
    right_overlap = np.zeros(len(right_filters))
    rows = offsets_to_group_ids(left_offsets)
    n_candidates = np.diff(right_offsets)[rows]
    for chunk in iter_group_slices(lengths_to_offsets(n_candidates), _PAIR_BATCH_SIZE):
        i = np.repeat(np.arange(chunk.start, chunk.stop), n_candidates[chunk])
        j = concat_ranges(right_offsets[rows[chunk]], n_candidates[chunk])
        overlap = _significant_overlap(
            _count_set_bits(left_filters[i] & right_filters[j]),
            left_bits[i],
            right_bits[j],
        )
        np.maximum.at(left_overlap, i, overlap)
        np.maximum.at(right_overlap, j, overlap)
    overlap = sum_by_group(left_overlap, left_offsets) + sum_by_group(
        right_overlap, right_offsets
    )
    total = sum_by_group(left_bits, left_offsets) + sum_by_group(
        right_bits, right_offsets
    )
    return np.divide(overlap, total, out=np.ones(len(total)), where=total > 0)


def _significant_overlap(
    common_bits: np.ndarray, left_bits: np.ndarray, right_bits: np.ndarray
) -> np.ndarray:
    """Return the chance-corrected count of common bits, or zero if it is within three standard deviations of chance."""
    min_bits = np.minimum(left_bits, right_bits)
    density = np.maximum(left_bits, right_bits) / FILTER_BITS
    excess = common_bits - min_bits * density
    is_significant = (excess > 3 * np.sqrt(min_bits * density * (1 - density))) & (
        density < 1
    )
    return np.divide(
        excess, 1 - density, out=np.zeros(len(common_bits)), where=is_significant
    )


def _unpack_filters(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    raw = TextBytes.of(packed)
    if (raw.bounds % (FILTER_BITS // 8)).any():
        raise ValueError(f"A digest consists of whole filters of {FILTER_BITS} bits")
    return raw.data.view(np.uint64).reshape(-1, FILTER_BITS // 64), raw.bounds // (
        FILTER_BITS // 8
    )


def _count_set_bits(filters: np.ndarray) -> np.ndarray:
    return np.bitwise_count(filters).sum(axis=1, dtype=np.int64)


def _distinct_features(
    texts: TextBytes, rarity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each text's distinct features, in order of first occurrence."""
    positions = select_feature_positions(texts, rarity)
    text_ids = np.searchsorted(texts.bounds, positions, "right") - 1
    hashes = np.zeros(len(positions), np.uint64)
    if len(positions):
        for word64 in (
            sliding_window_view(texts.data, WINDOW)[positions].view(np.uint64).T
        ):
            hashes = mix64(hashes ^ word64)
    featureless_ids = np.setdiff1d(np.flatnonzero(np.diff(texts.bounds)), text_ids)
    text_hashes = [
        xxhash.xxh64_intdigest(texts.data[texts.bounds[text] : texts.bounds[text + 1]])
        for text in featureless_ids
    ]
    text_ids = np.append(text_ids, featureless_ids)
    hashes = np.append(hashes, np.array(text_hashes, np.uint64))
    first_indices = np.sort(
        np.unique(hashes + text_ids.view(np.uint64), return_index=True)[1]
    )
    first_indices = first_indices[np.argsort(text_ids[first_indices], kind="stable")]
    return text_ids[first_indices], hashes[first_indices]


def _window_entropies(texts: TextBytes) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each byte chunk's offset and the entropies of the windows starting in it, plus 64 more on either side.

    Windows that cross a text boundary are marked unusable. Entropy is updated incrementally as the window slides,
    using the earlier occurrences of the incoming byte and the later occurrences of the outgoing byte.
    """
    for start in range(0, len(texts.data), _STRETCH):
        low = start - WINDOW
        high = min(start + _STRETCH, len(texts.data)) + 2 * WINDOW - 1
        data = np.pad(
            texts.data[max(low, 0) : high],
            (max(-low, 0), max(high - len(texts.data), 0)),
        )
        matches_ahead = np.zeros(len(data), np.uint8)
        matches_behind = np.zeros(len(data), np.uint8)
        for distance in range(1, WINDOW):
            equal = (data[distance:] == data[:-distance]).view(np.uint8)
            matches_ahead[:-distance] += equal
            matches_behind[distance:] += equal
        deltas = _ENTROPY_LOSS.take(matches_behind)
        deltas[WINDOW:] -= _ENTROPY_LOSS.take(matches_ahead[:-WINDOW])
        entropies = (1_024_000 - np.cumsum(deltas)[WINDOW - 1 :]) >> 10
        boundaries = texts.bounds[
            np.searchsorted(texts.bounds, low) : np.searchsorted(texts.bounds, high)
        ]
        crossing = (boundaries[:, None] - low - np.arange(1, WINDOW)).ravel()
        entropies[crossing[(crossing >= 0) & (crossing < len(entropies))]] = (
            _UNUSABLE_ENTROPY
        )
        yield start, entropies
