"""Tests for license scanning: winnowing, banded alignment, and reported matches. The notices are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from reelkit.llm.alignment import GAP, MATCH, MISMATCH, align
from reelkit.llm.license_templates import COMMON_TEMPLATES, read_templates
from reelkit.llm.licenses import LicenseIndex, scan_licenses, winnow
from tests.llm.corpora import corpus, edge_case_rows, random_text, with_clashing_columns
from tests.support import collect_sorted_rows, write_files

INDEX = LicenseIndex.of()
LICENSE_TEXTS = [
    (name, template.replace("{{", "").replace("}}", ""))
    for name, template in COMMON_TEMPLATES
]
MIT = max((text for name, text in LICENSE_TEXTS if name == "MIT"), key=len).split()
LONG_LICENSE_WORDS = random_text(
    7, 2_000, [f"term{number}" for number in range(5_000)]
).split()
LONG_LICENSE_INDEX = LicenseIndex.of([("Long", " ".join(LONG_LICENSE_WORDS))])


def scan(*texts, index=INDEX):
    """Return a list of (license, coverage, matched text) tuples for each text."""
    return [
        [
            (
                match["license"],
                match["coverage"],
                text[match["span_start"] : match["span_end"]],
            )
            for match in matches
        ]
        for text, matches in zip(texts, index.scan(pa.array(texts)).to_pylist())
    ]


def reference_score(pattern, text, offset, band):
    scores = np.zeros((len(pattern) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(pattern), len(text)):
        if abs(j - i - offset) <= band:
            diagonal = scores[i, j] + (MATCH if pattern[i] == text[j] else MISMATCH)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
            )
    return scores.max()


def test_banded_alignment_matches_full_matrix_reference():
    rng = np.random.default_rng(0)
    for _ in range(300):
        pattern, text = (rng.integers(3, size=rng.integers(1, 25)) for _ in range(2))
        offset = rng.integers(-8, 20)
        band = rng.integers(6)
        score, pattern_idx, text_idx = align(pattern, text, offset, band)
        assert score == reference_score(pattern, text, offset, band)
        assert np.array_equal(pattern[pattern_idx], text[text_idx])
        assert (
            score
            == MATCH * len(text_idx)
            + GAP * (np.maximum(np.diff(pattern_idx), np.diff(text_idx)) - 1).sum()
        )


def test_winnowing_selects_a_fingerprint_from_every_window():
    hashes = np.array(
        [77, 74, 42, 17, 98, 50, 17, 98, 8, 88, 67, 39, 77, 74, 42, 17, 98]
    )
    assert winnow(hashes, 4).tolist() == [3, 6, 8, 11, 15]


def test_each_template_matches_only_its_own_license():
    results = scan(
        *(
            f"{random_text(0, 30)}\n{text}\n{random_text(1, 30)}"
            for _, text in LICENSE_TEXTS
        )
    )
    assert [[match[:2] for match in matches] for matches in results] == [
        [(name, 1)] for name, _ in LICENSE_TEXTS
    ]


def test_spans_use_code_point_offsets_and_include_repeated_notices():
    text = "😀 é © 2020 Example. ALL RIGHTS RESERVED. All rights reserved\n * Licensed under “CC BY-NC 4.0”."
    assert scan(text) == [
        [
            ("LicenseRef-all-rights-reserved", 1, "ALL RIGHTS RESERVED"),
            ("LicenseRef-all-rights-reserved", 1, "All rights reserved"),
            ("CC-BY-NC-4.0", 1, "Licensed under “CC BY-NC 4.0"),
        ]
    ]


def test_reworded_and_truncated_texts_report_partial_coverage():
    rng = random.Random(0)
    edits = (
        rng.choice(["", "other", f"{word} new"]) if rng.random() < 0.15 else word
        for word in MIT[10:]
    )
    reworded = [*MIT[:10], *edits]
    [(name, coverage, span)], [(_, truncated_coverage, _)] = scan(
        "Note: " + "\n# ".join(reworded), " ".join(MIT[:65])
    )
    assert name == "MIT" and 0.8 < coverage < 0.97 and span.startswith("Permission")
    assert 0.7 < truncated_coverage < 0.8


@pytest.mark.parametrize(
    "parts, coverage",
    [
        ([(0, 1_000), 300, (1_000, 2_000)], 1),
        ([(0, 900), (1_100, 2_000)], 0.9),
        (
            [(0, 30), 60, (30, 500), (600, 1_000), 200, (1_000, 1_400), (1_700, 2_000)],
            0.8,
        ),
    ],
)
def test_long_license_matches_across_insertions_and_deletions(parts, coverage):
    """Each part is either a (start, end) range of license words or a number of words to insert."""
    text = " ".join(
        (
            random_text(0, p, ["added"])
            if isinstance(p, int)
            else " ".join(LONG_LICENSE_WORDS[slice(*p)])
        )
        for p in parts
    )
    assert scan(f"Terms: {text}. The end.", index=LONG_LICENSE_INDEX) == [
        [("Long", coverage, text)]
    ]


def test_matches_do_not_span_adjacent_copies_or_distant_fragments():
    truncated = " ".join(LONG_LICENSE_WORDS[:1_300])
    full = " ".join(LONG_LICENSE_WORDS)
    fragmented = " ".join(
        [
            *LONG_LICENSE_WORDS[:1_000],
            random_text(0, 5_000, ["added"]),
            *LONG_LICENSE_WORDS[1_000:],
        ]
    )
    assert scan(f"{truncated} {full}", fragmented, index=LONG_LICENSE_INDEX) == [
        [("Long", 0.65, truncated), ("Long", 1, full)],
        [],
    ]


def test_near_misses_and_notices_split_across_texts_do_not_match():
    texts = (
        "Released under the Acme License",
        "Licensed under the Apache License, Version 1",
        "All rights",
        "reserved",
    )
    assert scan(*texts) == [[], [], [], []]


def test_custom_templates():
    index = LicenseIndex.of([("B", "use it as you like"), ("A", "use it as you like")])
    assert scan("So use it as we like.", index=index) == [
        [("A", 0.8, "use it as we like")]
    ]
    with pytest.raises(ValueError, match="fewer than 3 words"):
        LicenseIndex.of([("A", "too short")])


def test_templates_read_from_folder_extend_common_templates(tmp_path):
    folder = write_files(
        tmp_path,
        {"Long-1.0.txt": "\n".join(LONG_LICENSE_WORDS), "README.md": "Not a license"},
    )
    index = LicenseIndex.of([*COMMON_TEMPLATES, *read_templates(folder)])
    [matches] = scan(
        "Not a license. Released under the MIT License. "
        + " ".join(LONG_LICENSE_WORDS),
        index=index,
    )
    assert [match[:2] for match in matches] == [("MIT", 1), ("Long-1.0", 1)]


def test_handles_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        *2 * [(99, random_text(0, 60_000) + " Released under the MIT License.")],
    ]
    scanned = scan_licenses(with_clashing_columns(corpus(spark, rows)))
    assert scanned.filter("size(licenses) = 0").count() == len(edge_case_rows())
    start = len(random_text(0, 60_000)) + 1
    assert collect_sorted_rows(
        scanned.selectExpr("doc_id", "inline(licenses)")
    ) == 2 * [(99, "MIT", 1.0, 5, start, start + 30)]
    assert scan_licenses(corpus(spark, [])).isEmpty()
