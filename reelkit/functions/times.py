"""UTC date and timestamp conversions shared by both rating sources.

These use epoch arithmetic because casts depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
# 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def epoch_to_timestamp(seconds: str) -> Column:
    """Convert epoch seconds to a timestamp. Values outside years 1 to 9999, such as epoch milliseconds, become null."""
    in_range = f"{seconds} BETWEEN {MIN_EPOCH_SECONDS} AND {MAX_EPOCH_SECONDS}"
    return F.expr(f"timestamp_seconds(if({in_range}, {seconds}, NULL))")


def date_to_timestamp(date: str) -> Column:
    """Convert a date to a timestamp at 00:00 UTC."""
    return F.expr(f"timestamp_seconds(bigint(unix_date({date})) * {SECONDS_PER_DAY})")


def utc_month(timestamp: str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.expr(f"trunc({_utc_date(timestamp)}, 'month')")


def utc_year(timestamp: str) -> Column:
    """Return the UTC year of a timestamp."""
    return F.expr(f"year({_utc_date(timestamp)})")


def _utc_date(timestamp: str) -> str:
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"
