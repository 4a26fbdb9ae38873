"""Banded local alignment of two word sequences (Smith and Waterman, 1981), as run inside one task."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

MATCH, MISMATCH, GAP, JUMP = 2, -1, -1, -24


def align(
    pattern: np.ndarray, text: np.ndarray, offset: int, band: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """The best local alignment that pairs ``pattern[i]`` only with words within ``band`` of ``text[offset + i]``.

    Returns its score, and the places of the equal words in the pattern and in the text. The cost is the pattern's
    length times the band, however long the text is.
    """
    if offset >= 0 and np.array_equal(pattern, text[offset : offset + len(pattern)]):
        return (
            MATCH * len(pattern),
            np.arange(len(pattern)),
            offset + np.arange(len(pattern)),
        )
    width = 2 * band + 1
    places = np.arange(offset - band, offset + len(pattern) + band)
    inside = sliding_window_view((places >= 0) & (places < len(text)), width)
    equal = inside & (
        sliding_window_view(text.take(places, mode="clip"), width) == pattern[:, None]
    )
    gains = np.where(equal, MATCH, MISMATCH)

    # Row i + 1 belongs to pattern[i], and a column to one diagonal. The last column stays zero, as the band's edge.
    scores = np.zeros((len(pattern) + 1, width + 1), np.int64)
    slope = GAP * np.arange(width)
    for above, row, gain in zip(scores, scores[1:], gains):
        entering = np.maximum(np.maximum(above[:-1] + gain, above[1:] + GAP), 0)
        row[:-1] = np.maximum.accumulate(entering - slope) + slope

    row, column = np.unravel_index(scores.argmax(), scores.shape)
    pairs = []
    while scores[row, column] > 0:
        if scores[row, column] == scores[row - 1, column] + gains[row - 1, column]:
            row -= 1
            if equal[row, column]:
                pairs.append((row, places[row + column]))
        elif scores[row, column] == scores[row - 1, column + 1] + GAP:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return int(scores.max()), *np.array(pairs[::-1], np.int64).reshape(-1, 2).T


def align_with_jumps(
    pattern: np.ndarray, text: np.ndarray, offset: int, band: int, seeds: np.ndarray
) -> tuple[int, np.ndarray, np.ndarray]:
    """As ``align``, but going on in another band wherever a passage too long for the first was added or removed.

    ``seeds`` has a row ``(place in the pattern, place in the text)`` for spots where the two are known to agree. What
    is left on either side of an aligned stretch is aligned around the offset that most of its seeds have, and joins
    the result if it gains more than a ``JUMP`` costs.
    """
    total, stretches = 0, []
    pending = [(np.array([0, 0]), np.array([len(pattern), len(text)]), offset, 0)]
    while pending:
        low, high, offset, toll = pending.pop()
        score, *places = align(
            pattern[low[0] : high[0]],
            text[low[1] : high[1]],
            offset + low[0] - low[1],
            band,
        )
        if score + toll <= 0:
            continue
        total = total + score + toll
        pairs = low + np.column_stack(places)
        stretches.append(pairs)
        for start, end in (low, pairs[0]), (pairs[-1] + 1, high):
            if (
                MATCH * min(end - start) + JUMP > 0
                and (inside := ((start <= seeds) & (seeds < end)).all(axis=1)).any()
            ):
                offsets, votes = np.unique(np.diff(seeds[inside]), return_counts=True)
                pending.append((start, end, offsets[votes.argmax()], JUMP))
    return (
        total,
        *np.sort(np.vstack(stretches or [np.empty((0, 2), np.int64)]), axis=0).T,
    )
