"""Arithmetic on timezone-naive timestamps. A day is always 24 hours, regardless of the session time zone.

Arguments are column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_format, expr

MICROS_PER_DAY = 86_400_000_000
MICROSECOND = "INTERVAL '0.000001' SECOND"
_EPOCH = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def add_days(timestamp: str, days: int) -> Column:
    """Add ``days`` to the timestamp. Negative values subtract."""
    return expr(f"{timestamp} + INTERVAL '{days}' DAY")


def full_days_between(start: str, end: str) -> Column:
    """Return the number of complete 24-hour periods from ``start`` to ``end``, not the calendar date difference."""
    return expr(f"(({end}) - ({start})) DIV INTERVAL '1' DAY")


def elapsed_days(start: str, end: str) -> Column:
    """Return the fractional number of days from ``start`` to ``end``."""
    return expr(f"((({end}) - ({start})) DIV {MICROSECOND}) / {MICROS_PER_DAY}")


def to_micros(timestamp: str) -> Column:
    """Convert the timestamp to microseconds since 0001-01-01, for use in sort keys and sketches."""
    return expr(f"(({timestamp}) - {_EPOCH}) DIV {MICROSECOND}")


def period_index(timestamp: str, days: int) -> Column:
    """Return the index of the tumbling window of ``days`` days that contains the timestamp."""
    return expr(f"(({timestamp}) - {_EPOCH}) DIV INTERVAL '{days}' DAY")


def month_start(timestamp: str) -> Column:
    """Return the first day of the timestamp's month."""
    return expr(f"trunc(CAST({timestamp} AS DATE), 'MONTH')")


def month_label(timestamp: str) -> Column:
    """Format the timestamp's month as ``yyyy-MM``, e.g. ``2011-03``."""
    return date_format(month_start(timestamp), "yyyy-MM")


def quarter_start(timestamp: str) -> Column:
    """Return the first day of the timestamp's calendar quarter."""
    return expr(f"trunc(CAST({timestamp} AS DATE), 'QUARTER')")
