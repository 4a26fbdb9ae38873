"""Parse genre lists and map them to a small set of main categories."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelkit.functions.expressions import let_expr, string_literal

DEFAULT_CATEGORY = "General"
NO_GENRES = "(no genres listed)"

# Maps each main category to its matching substrings. Earlier entries take precedence.
CATEGORY_RULES: Mapping[str, Sequence[str]] = {
    "Drama": ("drama",),
    "Comedy": ("comedy",),
    "Romance": ("romance",),
    "Action": ("action",),
    "Thriller": ("thriller", "crime"),
    "Documentary": ("document",),
    "Animation": ("animation", "anime"),
    "Family": ("family", "children"),
    "Horror": ("horror",),
    "SciFiFantasy": ("scifi", "sci-fi", "science", "fantasy"),
}


def split_genres(genres: str) -> Column:
    """Split a ``|``-separated genre list, keeping empty and duplicate entries. Null or empty input returns null."""
    return F.expr(rf"split(nullif({genres}, ''), r'\|')")


def genres_or_default(genres: str) -> Column:
    """Return the genre list, or 'General' if the movie has no genres."""
    return F.expr(f"if({genres} <> '{NO_GENRES}', {genres}, '{DEFAULT_CATEGORY}')")


def main_category(
    categories: str, rules: Mapping[str, Sequence[str]] = CATEGORY_RULES
) -> Column:
    """Return the first category matching the text before the first comma (case-insensitive), or 'General'."""
    when_clauses = " ".join(
        f"WHEN contains(head, {string_literal(keyword)}) THEN {string_literal(label)}"
        for label, keywords in rules.items()
        for keyword in keywords
    )
    label = let_expr(
        f"CASE {when_clauses} END", head=f"lower(substring_index({categories}, ',', 1))"
    )
    return F.expr(f"coalesce({label}, '{DEFAULT_CATEGORY}')")
