"""The four mood buckets, and mood sets encoded as integer bitmasks to keep rating rows small."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelkit.functions.expressions import constant_expr

MOODS = DARK, NEUTRAL, POSITIVE, INSPIRATIONAL = (
    "Dark",
    "Neutral",
    "Positive",
    "Inspirational",
)

# Sentiment score thresholds between mood buckets.
DARK_MAX_SCORE = -0.35
POSITIVE_MIN_SCORE = 0.15
INSPIRATIONAL_MIN_SCORE = 0.45

_MOOD_BITS = {mood: 1 << position for position, mood in enumerate(MOODS)}


def mood_bucket(score: str) -> Column:
    """Map a sentiment score to its mood bucket. A null score returns null."""
    return F.expr(f"""CASE WHEN {score} <= {DARK_MAX_SCORE}D THEN '{DARK}'
                 WHEN {score} < {POSITIVE_MIN_SCORE}D THEN '{NEUTRAL}'
                 WHEN {score} < {INSPIRATIONAL_MIN_SCORE}D THEN '{POSITIVE}'
                 WHEN {score} IS NOT NULL THEN '{INSPIRATIONAL}' END""")


def collect_mood_set(mood: str) -> Column:
    """Aggregate the moods of a group into a bitmask."""
    return F.expr(f"bit_or({constant_expr(_MOOD_BITS, 'map<string, int>')}[{mood}])")


def has_mood(mood_set: str, mood: str) -> Column:
    """Check whether a mood bitmask contains the given mood."""
    return F.expr(f"({mood_set} & {_MOOD_BITS[mood]}) <> 0")


def mood_set_to_array(mood_set: str) -> Column:
    """Decode a mood bitmask into an array of mood names."""
    moods_by_mask = [
        [mood for mood, bit in _MOOD_BITS.items() if mask & bit]
        for mask in range(1 << len(MOODS))
    ]
    return F.expr(f"{constant_expr(moods_by_mask, 'array<array<string>>')}[{mood_set}]")
