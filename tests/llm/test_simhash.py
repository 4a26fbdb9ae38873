"""Tests for SimHash fingerprints and connected components, checked against a brute-force reference."""

import random
import re

import numpy as np
import pytest
import xxhash

from reelkit.llm.bit_planes import (
    find_hamming_matches,
    find_component_roots,
    to_bit_planes,
)
from reelkit.llm.simhash import (
    drop_near_duplicates,
    fingerprint_components,
    find_near_duplicates,
)
from tests.llm.corpora import (
    corpus,
    sort_rows,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import create_df, collect_sorted_rows


def reference_simhash(text):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_groups(values, radius):
    """Map each distinct fingerprint to its connected component, using pairwise Hamming distances."""
    groups = []
    for value in set(values):
        adjacent = [
            group
            for group in groups
            if any(((value ^ other) % 2**64).bit_count() <= radius for other in group)
        ]
        groups = [group for group in groups if group not in adjacent] + [
            {value}.union(*adjacent)
        ]
    return {value: group for group in groups for value in group}


def generate_fingerprints(seed, n_values, bits=64):
    """Generate signed fingerprints, mostly by flipping a few of the lowest ``bits`` bits of an earlier one."""
    rng, values = random.Random(seed), [0]
    for _ in range(n_values):
        flip_mask = sum(1 << bit for bit in rng.sample(range(bits), rng.randint(1, 4)))
        values.append(
            rng.choice(values) ^ flip_mask
            if rng.random() < 0.9
            else rng.getrandbits(64)
        )
    return np.array(values, np.uint64).view(np.int64).tolist()


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8, 31, 63])
def test_bit_sliced_hamming_distances_match_popcount(radius):
    values = np.array(generate_fingerprints(radius, 191)).view(np.uint64)
    probes = np.repeat(values, 3)
    blocks = np.tile(np.arange(3), len(values))
    probe_idx, lanes = find_hamming_matches(
        to_bit_planes(values), probes, blocks, radius
    )
    expected = np.nonzero(np.bitwise_count(values[:, None] ^ values) <= radius)
    assert np.array_equal((probe_idx // 3, blocks[probe_idx] * 64 + lanes), expected)


def test_components_are_merged_across_slices_of_a_large_bucket():
    values = np.unique(np.array(generate_fingerprints(1, 1_800, bits=24)))
    roots = find_component_roots(
        values.view(np.uint64), np.full(len(values), len(values)), 2
    )
    groups = reference_groups(values.tolist(), 2)
    assert values[roots].tolist() == [min(groups[value]) for value in values.tolist()]


@pytest.mark.parametrize(
    "radius, bucket_rows, bits",
    [(2, 10_000, 64), (3, 10_000, 64), (2, 12, 14), (0, 1, 64)],
)
def test_splitting_oversized_buckets_preserves_components(
    spark, radius, bucket_rows, bits
):
    values = generate_fingerprints(2, 400, bits)
    components = fingerprint_components(
        create_df(spark, "node bigint", *zip(values)), radius, bucket_rows
    )
    roots = {
        value: min(group) for value, group in reference_groups(values, radius).items()
    }
    assert collect_sorted_rows(components) == sorted(
        (value, root) for value, root in roots.items() if value != root
    )


def test_deduplicates_edge_case_rows_and_near_duplicates(spark, no_broadcast):
    original = random_text(7, 4_000)
    rows = (
        edge_case_rows()
        + [(100 + n, original + " more" * n) for n in range(4)]
        + [(104, original.upper())]
    )
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = reference_groups(fingerprints, 2)

    def get_min_doc_id(value):
        ids = [
            row[0]
            for row, fingerprint in zip(rows, fingerprints)
            if fingerprint in groups[value] and row[0] is not None
        ]
        return min(ids, default=None)

    docs = with_clashing_columns(corpus(spark, rows))
    expected = sort_rows(
        (row[0], f"{value:016x}", get_min_doc_id(value))
        for row, value in zip(rows, fingerprints)
    )
    assert (
        collect_sorted_rows(
            find_near_duplicates(docs).select("doc_id", "fingerprint", "component_id")
        )
        == expected
    )
    assert get_min_doc_id(fingerprints[-4]) == 100

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated.select("doc_id")) == sort_rows(
        (get_min_doc_id(root),) for root in set(map(min, groups.values()))
    )


def test_handles_empty_corpus(spark):
    assert drop_near_duplicates(corpus(spark, [])).isEmpty()
