"""Extract years from titles and normalise titles into join keys for linking catalogs."""

from __future__ import annotations

import string
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

_BRACKETED_YEAR = r"\(([0-9]{4})\)"
_TRAILING_YEAR = rf"{_BRACKETED_YEAR}\s*\z"
_ARTICLE = "(?:the|a|an)"
_LEADING_ARTICLE = rf"\A\s*{_ARTICLE}\s+"
_TRAILING_ARTICLE = rf", {_ARTICLE}\z"
_NOT_ALPHANUMERIC = "[^a-z0-9]+"


def extract_last_year(title: str) -> Column:
    """The last ``(dddd)`` anywhere in a title: 2001 for 'Harbor (1984) (2001) cut'."""
    return _extract_last_int(title, _BRACKETED_YEAR)


def extract_trailing_year(title: str) -> Column:
    """Extract the ``(dddd)`` year at the end of a title, or null if there is none."""
    return _extract_last_int(title, _TRAILING_YEAR)


def canonical_title(title: str) -> Column:
    """Normalise a title to lowercase ASCII letters and digits, removing its trailing year and leading article.

    Titles in non-Latin scripts normalise to an empty string, which must not be used as a join key.
    """
    return F.expr(
        _remove_pattern(
            _lower_without_year(title), f"{_LEADING_ARTICLE}|{_NOT_ALPHANUMERIC}"
        )
    )


def relaxed_title(title: str) -> Column:
    """Normalise a title like ``canonical_title``, also stripping accents and a trailing article ('Harbor, The')."""
    # Strip articles before accents, so that a word like 'thé' is not mistaken for an article.
    without_articles = _remove_pattern(
        _remove_pattern(_lower_without_year(title), _TRAILING_ARTICLE), _LEADING_ARTICLE
    )
    base_letters = _build_base_letter_map()
    unaccented = f"translate({without_articles}, '{''.join(base_letters)}', '{''.join(base_letters.values())}')"
    return F.expr(_remove_pattern(unaccented, _NOT_ALPHANUMERIC))


def _extract_last_int(title: str, pattern: str) -> Column:
    return F.expr(
        f"int(try_element_at(regexp_extract_all({title}, r'{pattern}', 1), -1))"
    )


def _remove_pattern(text: str, pattern: str) -> str:
    return f"regexp_replace({text}, r'{pattern}', '')"


def _lower_without_year(title: str) -> str:
    # The lookbehind anchors the match to the start of a whitespace run, so long runs are not rescanned.
    without_year = _remove_pattern(title, rf"(?<!\s)\s*+{_TRAILING_YEAR}")
    return f"lower({without_year})"


@cache
def _build_base_letter_map() -> dict[str, str]:
    """Map each character whose NFD decomposition starts with a letter from a to z to that base letter."""
    base_pairs = (
        (character, unicodedata.normalize("NFD", character)[0])
        for character in map(chr, range(0x80, 0x2200))
    )
    return {
        character: base
        for character, base in base_pairs
        if base in string.ascii_lowercase
    }
