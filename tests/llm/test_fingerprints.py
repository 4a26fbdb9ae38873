"""Tests for similarity digests: feature selection against a brute-force reference, and similarity scoring."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelkit.llm import fingerprints
from reelkit.llm.batches import TextBytes
from reelkit.llm.fingerprints import (
    compare_digests,
    digests,
    fingerprint_documents,
    digest_similarity,
    compute_entropy_ranks,
)
from tests.llm.corpora import corpus, edge_case_rows, random_text, with_clashing_columns
from tests.support import collect_sorted_rows

TEXTS = [random_text(seed, 150) for seed in range(5)] + [
    "short",
    "ab" * 200 + random_text(5, 40) + "-" * 100,
]


@pytest.fixture(scope="module")
def rarity(spark):
    return compute_entropy_ranks(corpus(spark, enumerate(TEXTS)))


def reference_entropies(data):
    """Return the entropy of each 64-byte window, scaled to 0-1000, with each byte value's term rounded to 1/1024."""
    window_byte_counts = (
        Counter(data[start : start + 64]).values() for start in range(len(data) - 63)
    )
    return [
        (1_024_000 - sum(round(n * math.log2(n) * 1_024_000 / 384) for n in counts))
        // 1024
        for counts in window_byte_counts
    ]


def reference_features(data, rarity):
    entropies = reference_entropies(data)
    candidates = [
        position
        for position, entropy in enumerate(entropies)
        if entropy in fingerprints.USABLE_ENTROPY
    ]
    windows = (
        [position for position in candidates if start <= position < start + 64]
        for start in range(-63, len(data))
    )
    votes = Counter(
        min(window, key=lambda position: rarity[entropies[position]])
        for window in windows
        if window
    )
    return sorted(position for position, count in votes.items() if count >= 16)


def alike(left_text, right_text, rarity):
    return compare_digests(
        digests(pa.array([left_text]), rarity), digests(pa.array([right_text]), rarity)
    )[0]


def test_entropy_ranks_match_corpus_window_frequencies(rarity):
    entropy_counts = Counter(
        entropy for text in TEXTS for entropy in reference_entropies(text.encode())
    )
    usable_entropies = fingerprints.USABLE_ENTROPY
    assert sorted(usable_entropies, key=rarity.__getitem__) == sorted(
        usable_entropies, key=entropy_counts.__getitem__
    )


@pytest.mark.parametrize("stretch", [100, 1 << 17])
def test_feature_selection_matches_reference_across_chunk_sizes(
    rarity, monkeypatch, stretch
):
    monkeypatch.setattr(fingerprints, "_STRETCH", stretch)
    text_bytes = TextBytes.of(pa.array(TEXTS))
    features = (reference_features(text.encode(), rarity) for text in TEXTS)
    expected = [
        start + position
        for start, positions in zip(text_bytes.bounds, features)
        for position in positions
    ]
    assert (
        fingerprints.select_feature_positions(text_bytes, rarity).tolist() == expected
    )


@pytest.mark.parametrize("n_words", [300, 12_000])
def test_similarity_approximates_overlap_fraction(rarity, n_words):
    words = random_text(10, n_words).split()
    other_words = random_text(11, n_words).split()
    for overlap in (0, 0.25, 0.5, 0.9, 1):
        n_shared = int(overlap * n_words)
        text = " ".join(words)
        edited = " ".join(words[:n_shared] + other_words[n_shared:])
        assert (
            alike(text, edited, rarity)
            == alike(edited, text, rarity)
            == pytest.approx(overlap, abs=0.1)
        )
    assert alike(text, text, rarity) == 1


def test_similarity_is_robust_to_reordered_passages(rarity):
    passages = [random_text(seed, 150) for seed in range(20, 25)]
    assert (
        alike(
            "\n".join(passages), "\n".join(random.Random(1).sample(passages, 5)), rarity
        )
        > 0.75
    )


def test_long_text_uses_multiple_unsaturated_bloom_filters(rarity):
    filters = np.frombuffer(
        digests(pa.array([random_text(12, 30_000)]), rarity)[0].as_py(), np.uint8
    ).reshape(-1, 256)
    assert len(filters) > 15 and np.bitwise_count(filters).sum(axis=1).max() <= 5 * 160


def test_handles_edge_case_rows(spark):
    docs = with_clashing_columns(corpus(spark, edge_case_rows()))
    rarity = compute_entropy_ranks(docs)
    fingerprinted_df = fingerprint_documents(docs, rarity)
    digest_col = F.col("fingerprint")
    null_col = F.lit(None).cast("binary")
    rows = collect_sorted_rows(
        fingerprinted_df.select(
            "text",
            "fingerprint",
            digest_similarity(digest_col, digest_col),
            digest_similarity(digest_col, null_col),
        )
    )
    assert len(rows) == len(edge_case_rows())
    for text, digest, self_similarity, null_similarity in rows:
        assert digest == digests(pa.array([text or ""]), rarity)[0].as_py() and bool(
            digest
        ) == bool(text)
        assert (self_similarity, null_similarity) == (1, not text)
    assert alike("one", "two", rarity) == 0


def test_handles_empty_corpus(spark):
    docs = corpus(spark, [])
    assert fingerprint_documents(docs, compute_entropy_ranks(docs)).isEmpty()
