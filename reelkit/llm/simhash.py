"""SimHash near-duplicate detection: documents match when their fingerprints are within a small Hamming distance.

The search is exact. Fingerprints are split into ``max_distance + 1`` bands, so by the pigeonhole principle any matching
pair agrees on at least one band and shares its bucket. Oversized buckets are split recursively on their remaining
bits. Distances within a bucket are computed with the bit-sliced comparison in ``bit_planes``.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.functions.expressions import constant_expr
from reelkit.llm.batches import (
    NOT_SPACE,
    TextBytes,
    lengths_to_offsets,
    map_texts,
    offsets_to_group_ids,
    concat_ranges,
)
from reelkit.llm.bit_planes import find_component_roots
from reelkit.llm.corpus import (
    doc_id,
    first_row,
    filter_kept_rows,
    materialize_with_row_ids,
    text_hash,
    text_or_empty,
)
from reelkit.operators.components import connected_components
from reelkit.operators.joins import join_lookup
from reelkit.session import shuffle_partitions
from reelkit.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
MAX_BUCKET_ROWS = 16_384

_SHARD_ROWS = 500_000
_BUCKET_KEYS = ["mask", "bits"]
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a signed 64-bit fingerprint. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Shingles are ASCII-lowercased words joined by spaces, and are not deduplicated. A text with fewer than
    ``shingle_words`` words is a single shingle. A null text or one with no words has fingerprint zero.
    """
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), text, "bigint"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id, kept, text_hash)`` per row, with a hex-encoded fingerprint.

    ``component_id`` is the smallest id in the connected component, with nulls ordered last. Exactly one row with that
    id is marked ``kept``, even if rows are duplicated. Null texts and texts with no words share fingerprint zero and
    so one component. Long texts are not truncated. Other columns are ignored, and an empty corpus returns no rows.
    """
    df = materialize_with_row_ids(
        docs.select(
            doc_id(), simhash(text_or_empty(), shingle_words).alias("node"), text_hash()
        )
    )
    roots = fingerprint_components(df.select("node"), max_distance, max_bucket_rows)
    df = materialize(
        join_lookup(df, roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    components = df.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), first_row().alias("first_row")
    )
    return join_lookup(df, components, "root").selectExpr(
        "doc_id",
        "lower(lpad(hex(node), 16, '0')) AS fingerprint",
        "component_id",
        "row_no = first_row AS kept",
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per component found by ``find_near_duplicates``, preserving all columns."""
    return filter_kept_rows(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def fingerprint_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return ``(node, root)`` for each non-root fingerprint in ``node``. The root is the smallest in its component.

    ``max_bucket_rows`` limits how many fingerprints are compared pairwise; it does not affect the result.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits")
    buckets = _assign_buckets(
        materialize(fingerprints.distinct()), max_distance, max_bucket_rows
    )
    n_shards = max(
        4 * shuffle_partitions(fingerprints.sparkSession),
        buckets.count() // _SHARD_ROWS,
    )

    def find_spanning_edges(shard: pa.Table) -> pa.Table:
        masks, bits, nodes = (
            shard[name].to_numpy() for name in (*_BUCKET_KEYS, "node")
        )
        order = np.lexsort((nodes, bits, masks))
        masks = masks[order]
        bits = bits[order]
        nodes = nodes[order]
        ends = np.append(
            np.flatnonzero((masks[1:] != masks[:-1]) | (bits[1:] != bits[:-1])) + 1,
            len(nodes),
        )
        roots = nodes[
            find_component_roots(
                nodes.view(np.uint64),
                np.repeat(ends, np.diff(ends, prepend=0)),
                max_distance,
            )
        ]
        return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})

    sharded = buckets.withColumn(
        "shard", F.pmod(F.xxhash64(*_BUCKET_KEYS), F.lit(n_shards))
    ).groupBy("shard")
    return connected_components(
        sharded.applyInArrow(find_spanning_edges, "a bigint, b bigint")
    )


def _assign_buckets(
    nodes: DataFrame, max_distance: int, max_bucket_rows: int
) -> DataFrame:
    """Return ``(mask, bits, node)`` such that matching nodes share a ``(mask, bits)`` bucket and none is oversized.

    A bucket with f unmasked bits holds at most 2^f distinct nodes, so only a few rounds of splitting are needed.
    """
    pending, masks, leaf_buckets = nodes.selectExpr("0L AS mask", "node"), [0], []
    while masks:
        extended_masks = [_extend_mask(mask, max_distance + 1) for mask in masks]
        extended_masks = constant_expr(
            extended_masks, "array<array<struct<wider: bigint, last: boolean>>>"
        )
        bucketed = pending.selectExpr(
            "node",
            f"inline(map_from_arrays({constant_expr(masks, 'array<bigint>')}, {extended_masks})[mask])",
        ).selectExpr("wider AS mask", "node & wider AS bits", "node", "last")
        counts = bucketed.filter("NOT last").groupBy(*_BUCKET_KEYS).count()
        oversized = materialize(
            counts.filter(f"count > {max_bucket_rows}").select(*_BUCKET_KEYS)
        )
        masks = [mask for (mask,) in oversized.select("mask").distinct().collect()]
        leaf_buckets.append(
            join_lookup(bucketed, oversized, _BUCKET_KEYS, "left_anti")
            if masks
            else bucketed
        )
        if masks:
            pending = materialize(
                join_lookup(bucketed, oversized, _BUCKET_KEYS, "left_semi")
                .select("mask", "node")
                .distinct()
            )
    return reduce(DataFrame.unionByName, leaf_buckets).drop("last")


def _extend_mask(mask: int, n_bands: int) -> list[dict]:
    """Extend ``mask`` with each band of its unset bits. ``last`` flags masks with too few bits left to split again."""
    unset_bits = [
        -(2**63) if bit == 63 else 1 << bit for bit in range(64) if not mask >> bit & 1
    ]
    bands = (unset_bits[start::n_bands] for start in range(n_bands))
    return [
        {"wider": mask | sum(band), "last": len(unset_bits) - len(band) < n_bands}
        for band in bands
    ]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes, offsets = _shingle_hashes(
        TextBytes.of(pc.ascii_lower(texts)), shingle_words
    )
    bin_offsets = offsets_to_group_ids(offsets) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > np.diff(offsets)[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view(np.int64).ravel()
    )


def _shingle_hashes(
    texts: TextBytes, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes and per-text offsets."""
    words = texts.words()
    lengths = words.ends - words.starts
    n_words = np.diff(words.bounds)
    word_offsets = lengths_to_offsets(lengths + 1)
    normalised = np.full(word_offsets[-1], ord(" "), np.uint8)
    in_word = np.ones(word_offsets[-1], bool)
    in_word[word_offsets[1:] - 1] = False
    normalised[in_word] = texts.data[NOT_SPACE[texts.data]]

    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
    first_words = concat_ranges(words.bounds[:-1], n_shingles)
    starts = word_offsets[first_words]
    ends = word_offsets[first_words + np.repeat(widths, n_shingles)] - 1
    data = normalised.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = (
        digest(data[start:end], HASH_SEED)
        for start, end in zip(memoryview(starts), memoryview(ends))
    )
    return np.fromiter(hashes, np.uint64, len(starts)), lengths_to_offsets(n_shingles)
