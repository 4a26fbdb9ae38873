"""Task-local, bit-sliced search for 64-bit fingerprints within a Hamming radius of each other.

Blocks of 64 fingerprints are stored transposed, as one word per bit position. One XOR then compares a bit of a probe
with the whole block, and carry-save adders accumulate the 64 distances in a few words, one per counter bit.
"""

from __future__ import annotations

import numpy as np

from reelkit.llm.batches import lengths_to_offsets, concat_ranges, iter_group_slices

LANES = 64

_ALL_LANES = ~np.uint64(0)
_PLANES_PER_CHECK = 8
_COMPARISON_BATCH_SIZE = 1 << 14


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to a (plane, block) array, where bit ``i`` of ``[p, b]`` is bit ``p`` of fingerprint ``64 b + i``."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES), "edge")
    bits = _unpack_bits(padded).reshape(-1, LANES, 64).transpose(2, 0, 1)
    return np.ascontiguousarray(np.packbits(bits, axis=2, bitorder="little")).view(
        np.uint64
    )[:, :, 0]


def find_hamming_matches(
    planes: np.ndarray, probes: np.ndarray, blocks: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block, and return ``(comparison, lane)`` for all distances up to ``radius``.

    Counters are initialised to overflow just past the radius. A block is pruned once all its counters have overflowed.
    """
    n_digits = max(radius.bit_length(), 1)
    bias = 2**n_digits - 1 - radius
    counters = [
        np.full(len(probes), _ALL_LANES if bias >> digit & 1 else 0, np.uint64)
        for digit in range(n_digits)
    ]
    overflow = np.zeros(len(probes), np.uint64)
    comparisons = np.arange(len(probes))
    for plane in range(0, 64, 2):
        diff_a, diff_b = (
            planes[bit][blocks] ^ -(probes >> bit & 1) for bit in (plane, plane + 1)
        )
        half_sum = diff_a ^ diff_b
        carry, counters[0] = (
            diff_a & diff_b | half_sum & counters[0],
            half_sum ^ counters[0],
        )
        for digit in range(1, n_digits):
            carry, counters[digit] = carry & counters[digit], carry ^ counters[digit]
        overflow |= carry
        if (plane + 2) % _PLANES_PER_CHECK == 0:
            active = np.flatnonzero(overflow != _ALL_LANES)
            probes, blocks, overflow, comparisons = (
                probes[active],
                blocks[active],
                overflow[active],
                comparisons[active],
            )
            counters = [counter[active] for counter in counters]
    matches, lanes = np.nonzero(_unpack_bits(~overflow))
    return comparisons[matches], lanes


def find_component_roots(
    fingerprints: np.ndarray, bucket_ends: np.ndarray, radius: int
) -> np.ndarray:
    """Return the smallest index in each fingerprint's connected component, linking fingerprints within ``radius``.

    Fingerprint ``i`` is compared with the blocks that cover ``fingerprints[i + 1:bucket_ends[i]]``.
    Edges are merged incrementally, so the full pair list of a dense bucket is never materialised.
    """
    planes = to_bit_planes(fingerprints)
    indices = np.arange(len(fingerprints))
    first_blocks = (indices + 1) // LANES
    n_blocks = np.where(
        bucket_ends > indices + 1, (bucket_ends - 1) // LANES - first_blocks + 1, 0
    )
    roots = indices.copy()
    for rows in iter_group_slices(lengths_to_offsets(n_blocks), _COMPARISON_BATCH_SIZE):
        probes = np.repeat(indices[rows], n_blocks[rows])
        blocks = concat_ranges(first_blocks[rows], n_blocks[rows])
        matches, lanes = find_hamming_matches(
            planes, fingerprints[probes], blocks, radius
        )
        roots = merge_components(
            roots,
            probes[matches],
            np.minimum(blocks[matches] * LANES + lanes, len(indices) - 1),
        )
    return roots


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each ``(left, right)`` pair, and return the smallest index in each element's connected component."""
    while True:
        left, right = roots[left], roots[right]
        disjoint = left != right
        if not disjoint.any():
            return roots
        left, right = left[disjoint], right[disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)
