"""Strict parsers for numeric and date strings. Invalid values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts are more lenient than these patterns: they accept '1d' as a number and '2020-1' as a date.
_INTEGER_PATTERN = r"\A\s*+[+-]?+[0-9]++\s*+\z"
_NUMBER_PATTERN = (
    r"\A\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?\s*+\z"
)
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def to_integer(text: str, data_type: str = "bigint") -> Column:
    """Parse an optionally signed ASCII integer that fits ``data_type``, ignoring surrounding ASCII whitespace."""
    # For typical values the cast alone is strict enough, and skipping the regex is twice as fast.
    fast_path = f"{_has_digit_at_both_ends(text)} AND NOT contains({text}, '.')"
    return F.expr(
        f"if({fast_path} OR {text} RLIKE r'{_INTEGER_PATTERN}', try_cast({text} AS {data_type}), NULL)"
    )


def to_number(text: str) -> Column:
    """Parse a finite number with an optional decimal point and exponent."""
    fast_path = f"octet_length({text}) = 3 AND {_has_digit_at_both_ends(text)} AND contains({text}, '.')"
    number = f"try_cast({text} AS double)"
    return F.expr(
        f"if({fast_path} OR {text} RLIKE r'{_NUMBER_PATTERN}' AND {is_finite(number)}, {number}, NULL)"
    )


def parse_date(text: str) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return F.expr(
        f"if({text} RLIKE r'{_DATE_PATTERN}', try_cast({text} AS date), NULL)"
    )


def repair_epoch(text: str) -> Column:
    """Parse a malformed epoch value by stripping all non-digit characters."""
    return F.expr(
        f"try_cast(nullif(regexp_replace({text}, '[^0-9]+', ''), '') AS bigint)"
    )


def empty_to_null(text: str) -> Column:
    """Convert empty strings to null, since exports do not distinguish empty fields from missing ones."""
    return F.expr(f"nullif({text}, '')")


def is_finite(number: str) -> str:
    """Return a SQL predicate that is false for NaN and infinite values."""
    return f"abs({number}) < double('inf')"


def _has_digit_at_both_ends(text: str) -> str:
    return f"{text} >= '0' AND {text} < ':' AND substring(binary({text}), -1) BETWEEN binary('0') AND binary('9')"
