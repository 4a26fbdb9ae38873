"""Detect license texts and notices in documents, even if they are reflowed, reworded or truncated.

Templates are winnowed to a small set of word-trigram fingerprints (Schleimer, Wilkerson and Aiken, 2003), which an
inverted index maps back to their positions. Every document trigram is looked up in the index. Hits that agree on the
template's start offset form a candidate, and a banded alignment around that offset gives the coverage and the span.
Where a whole passage was inserted or deleted, the hits beyond it determine the band in which the alignment continues.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from reelkit.llm.alignment import align_with_jumps
from reelkit.llm.batches import (
    Spans,
    TextBytes,
    find_sorted,
    map_texts,
    concat_ranges,
    mix64,
)
from reelkit.llm.corpus import text_or_empty
from reelkit.llm.license_templates import COMMON_TEMPLATES

NGRAM_SIZE = 3
WINNOWING_WINDOW = 4
MIN_COVERAGE = 0.6
MAX_TEMPLATE_WORDS = 5_000_000

_MAX_BAND = 48
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "coverage": pa.float64(),
            "matched_words": pa.int64(),
            "span_start": pa.int64(),
            "span_end": pa.int64(),
        }
    )
)


class _Template(NamedTuple):
    """A compiled template: word hashes, required phrase ranges and their words, and winnowed trigram positions."""

    license: str
    words: np.ndarray
    required: list[tuple[int, int]]
    required_words: set[int]
    winnowed: np.ndarray


class _Match(NamedTuple):
    """An alignment result, with the indices of the first and last matched words in the text."""

    score: int
    coverage: float
    license: str
    matched_words: int
    first: int
    last: int


@dataclass(frozen=True)
class LicenseIndex:
    """An inverted index that maps sorted ``fingerprints`` to their templates and their positions within them."""

    templates: list[_Template]
    fingerprints: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    min_coverage: float

    @classmethod
    def of(
        cls,
        license_texts: Iterable[tuple[str, str]] = COMMON_TEMPLATES,
        min_coverage: float = MIN_COVERAGE,
    ) -> LicenseIndex:
        """Build an index from ``(license, text)`` pairs, where ``{{...}}`` marks phrases that must match exactly.

        The index is serialised with the tasks, so more than ``MAX_TEMPLATE_WORDS`` words in total are rejected.
        """
        templates = [_compile_template(*entry) for entry in license_texts]
        if (
            not 0
            < sum(len(template.words) for template in templates)
            <= MAX_TEMPLATE_WORDS
        ):
            raise ValueError(
                f"Expected at least one template, and at most {MAX_TEMPLATE_WORDS} words in all"
            )
        fingerprints = np.concatenate(
            [_hash_ngrams(template.words)[template.winnowed] for template in templates]
        )
        template_ids = np.repeat(
            np.arange(len(templates)),
            [len(template.winnowed) for template in templates],
        )
        positions = np.concatenate([template.winnowed for template in templates])
        order = np.argsort(fingerprints)
        return cls(
            templates,
            fingerprints[order],
            template_ids[order],
            positions[order],
            min_coverage,
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the license matches for each text."""
        text_bytes, spans, word_hashes = _hash_words(texts)
        matches_by_text = [[] for _ in texts]
        for text_id, hits in groupby(self._hits(word_hashes, spans), itemgetter(0)):
            text_words = word_hashes[spans.bounds[text_id] : spans.bounds[text_id + 1]]
            vocabulary = set(text_words.tolist())
            for _, template_id, seeds in hits:
                if self.templates[template_id].required_words <= vocabulary:
                    matches_by_text[text_id] += self._matches(
                        template_id, text_words, seeds
                    )
        results = [
            _format_matches(text_bytes, spans, text_id, _remove_overlaps(matches))
            for text_id, matches in enumerate(matches_by_text)
        ]
        return pa.array(results, _MATCHES_TYPE)

    @cached_property
    def _min_hits(self) -> np.ndarray:
        """Minimum hits per template: a third of the fingerprints expected to match if words were missing at random."""
        return (
            np.array([len(template.winnowed) for template in self.templates])
            * self.min_coverage**NGRAM_SIZE
            / 3
        )

    def _hits(
        self, word_hashes: np.ndarray, spans: Spans
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield ``(text_id, template_id, seeds)`` for each text and template with enough hits.

        Seeds are ``(template position, text position)`` pairs, sorted by offset.
        """
        ngrams = _hash_ngrams(word_hashes)
        hits, posting_starts = find_sorted(self.fingerprints, ngrams)
        n_postings = (
            np.searchsorted(self.fingerprints, ngrams[hits], "right") - posting_starts
        )
        hits = np.repeat(hits, n_postings)
        postings = concat_ranges(posting_starts, n_postings)
        text_ids = np.searchsorted(spans.bounds, hits, "right") - 1
        pair_keys = text_ids * len(self.templates) + self.owners[postings]
        seeds = np.column_stack([self.places[postings], hits - spans.bounds[text_ids]])
        order = np.lexsort((np.diff(seeds).ravel(), pair_keys))
        order = order[(hits + NGRAM_SIZE <= spans.bounds[text_ids + 1])[order]]
        unique_keys, starts, counts = np.unique(
            pair_keys[order], return_index=True, return_counts=True
        )
        has_min_hits = counts >= self._min_hits[unique_keys % len(self.templates)]
        for pair_key, start, count in zip(
            unique_keys[has_min_hits], starts[has_min_hits], counts[has_min_hits]
        ):
            yield *divmod(pair_key, len(self.templates)), seeds[
                order[start : start + count]
            ]

    def _matches(
        self, template_id: int, word_hashes: np.ndarray, seeds: np.ndarray
    ) -> Iterator[_Match]:
        """Yield matches by aligning around the offsets with the most hits, once per band."""
        template = self.templates[template_id]
        offsets = np.diff(seeds).ravel()
        band = min(len(template.words) // 3, _MAX_BAND)
        # Stay below the minimum match length, so that an alignment cannot jump into the next copy of its template.
        seed_radius = self.min_coverage * len(template.words) - 1
        candidates, votes = np.unique(offsets, return_counts=True)
        support = np.searchsorted(
            offsets, candidates + band, "right"
        ) - np.searchsorted(offsets, candidates - band)
        is_eligible = support >= self._min_hits[template_id]
        matched_offsets = set()
        for candidate in np.argsort(-votes, kind="stable"):
            offset = candidates[candidate]
            if not is_eligible[candidate] or offset in matched_offsets:
                continue
            is_eligible[_slice_within_radius(candidates, offset, band)] = False
            nearby_seeds = seeds[
                _slice_within_radius(offsets, offset, int(seed_radius))
            ]
            score, template_pos, text_pos = align_with_jumps(
                template.words, word_hashes, offset, band, nearby_seeds
            )
            coverage = len(template_pos) / len(template.words)
            if coverage >= self.min_coverage and _matches_required_phrases(
                template, template_pos, text_pos
            ):
                matched_offsets.update((text_pos - template_pos).tolist())
                yield _Match(
                    score,
                    coverage,
                    template.license,
                    len(text_pos),
                    text_pos[0],
                    text_pos[-1],
                )


def scan_licenses(docs: DataFrame, index: LicenseIndex | None = None) -> DataFrame:
    """Add ``licenses``, a list of ``(license, coverage, matched_words, span_start, span_end)`` in text order.

    ``coverage`` is the fraction of template words matched. Spans are zero-based, end-exclusive code point offsets.
    Overlapping matches are resolved by highest alignment score, then highest coverage, then license name.
    Texts without a match, including null and empty ones, get an empty list. Long texts are scanned in full.
    Duplicate rows and other columns are preserved, but an existing ``licenses`` column is overwritten.
    An empty corpus returns no rows.
    """
    scan = (index or LicenseIndex.of()).scan
    return docs.withColumn(
        "licenses",
        map_texts(scan, text_or_empty(), from_arrow_type(_MATCHES_TYPE).simpleString()),
    )


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct positions of the minimum hash in each sliding window, taking the rightmost on ties."""
    windows = sliding_window_view(hashes, window_size)
    return np.unique(
        np.arange(len(windows)) + window_size - 1 - windows[:, ::-1].argmin(axis=1)
    )


def _compile_template(license_id: str, license_text: str) -> _Template:
    _, segments, word_hashes = _hash_words(
        pa.array(re.split(r"\{\{|\}\}", license_text))
    )
    if len(word_hashes) < NGRAM_SIZE:
        raise ValueError(
            f"A template of {license_id} has fewer than {NGRAM_SIZE} words"
        )
    required = [
        (start, end)
        for start, end in list(pairwise(segments.bounds))[1::2]
        if end > start
    ]
    required_words = {
        word for start, end in required for word in word_hashes[start:end].tolist()
    }
    # Shrink the window for short notices, which have too few trigrams to discard any.
    window_size = min(WINNOWING_WINDOW, len(word_hashes) // 16 + 1)
    return _Template(
        license_id,
        word_hashes,
        required,
        required_words,
        winnow(_hash_ngrams(word_hashes), window_size),
    )


def _hash_words(texts: pa.Array) -> tuple[TextBytes, Spans, np.ndarray]:
    text_bytes = TextBytes.of(pc.ascii_lower(texts))
    spans = text_bytes.bare_words()
    return text_bytes, spans, text_bytes.hashes(spans.starts, spans.ends)


def _hash_ngrams(word_hashes: np.ndarray) -> np.ndarray:
    hashes = word_hashes
    for shift in range(1, NGRAM_SIZE):
        hashes = hashes[:-1] * np.uint64(1_000_003) + word_hashes[shift:]
    return mix64(hashes)


def _slice_within_radius(sorted_values: np.ndarray, centre: int, radius: int) -> slice:
    return slice(
        *np.searchsorted(sorted_values, [centre - radius, centre + radius + 1])
    )


def _matches_required_phrases(
    template: _Template, template_pos: np.ndarray, text_pos: np.ndarray
) -> bool:
    """Return whether every required phrase is matched exactly, with no inserted words."""
    for start, end in template.required:
        low, high = np.searchsorted(template_pos, [start, end])
        if (
            high - low < end - start
            or text_pos[high - 1] - text_pos[low] >= end - start
        ):
            return False
    return True


def _remove_overlaps(matches: list[_Match]) -> list[_Match]:
    selected, covered_positions = [], set()
    for match in sorted(
        matches,
        key=lambda match: (-match.score, -match.coverage, match.license, match.first),
    ):
        if covered_positions.isdisjoint(
            positions := range(match.first, match.last + 1)
        ):
            covered_positions.update(positions)
            selected.append(match)
    return sorted(selected, key=lambda match: match.first)


def _format_matches(
    text_bytes: TextBytes, spans: Spans, text_id: int, matches: list[_Match]
) -> list[tuple]:
    """Format one text's matches as output tuples, converting word indices to code point offsets."""
    results = []
    byte_offset = text_bytes.bounds[text_id]
    code_point = 0
    for match in matches:
        span = []
        for boundary in (
            spans.starts[spans.bounds[text_id] + match.first],
            spans.ends[spans.bounds[text_id] + match.last],
        ):
            byte_offset, code_point = boundary, code_point + np.count_nonzero(
                text_bytes.data[byte_offset:boundary] >> 6 != 0b10
            )
            span.append(code_point)
        results.append((match.license, match.coverage, match.matched_words, *span))
    return results
