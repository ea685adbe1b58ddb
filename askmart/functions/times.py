"""Date and time expressions that use UTC regardless of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_add,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    year,
)

from askmart.functions.numbers import integer_divide

# Start of the forum's history; any earlier timestamp is a data error.
FORUM_START = datetime(2008, 1, 1, tzinfo=UTC)

# Default as-of date for jobs, fixed so that reruns are reproducible.
DEFAULT_RUN_DATE = date(2025, 9, 30)

GRAINS = ("day", "week", "month", "quarter", "year")

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    days = _floor_divide(unix_seconds(timestamp), SECONDS_PER_DAY)
    return date_from_unix_date(days.cast("int"))


def utc_midnight(timestamp: Column | str) -> Column:
    """Truncate a timestamp to midnight UTC."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, SECONDS_PER_DAY))


def utc_year(timestamp: Column | str) -> Column:
    """Return the UTC calendar year of a timestamp."""
    return year(utc_date(timestamp)).cast("long")


def period_start(timestamp: Column | str, grain: str) -> Column:
    """Return the start date of the UTC period containing a timestamp; weeks start on Monday."""
    if grain not in GRAINS:
        raise ValueError(
            f"unknown time grain {grain!r}; choose from {', '.join(GRAINS)}"
        )
    return utc_date(timestamp) if grain == "day" else trunc(utc_date(timestamp), grain)


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC like ``2007-12-31 23:59:59``, truncating fractional seconds."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")


def is_in_date_range(
    column: str, start: date | None = None, end: date | None = None
) -> Column:
    """Return whether a timestamp is within an inclusive UTC date range; both bounds are optional.

    The column is compared with literals to allow predicate pushdown to the Parquet scan.
    """
    start_filter = col(column) >= _midnight(start) if start else lit(True)
    end_filter = col(column) < _midnight(end) + timedelta(days=1) if end else lit(True)
    return start_filter & end_filter


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact duration from ``start`` to ``end`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return whole seconds from ``start`` to ``end``, rounded toward negative infinity."""
    return _floor_divide(micros_between(start, end), MICROS_PER_SECOND)


def _midnight(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=UTC)


def _floor_divide(value: Column, divisor: int) -> Column:
    return integer_divide(value - pmod(value, divisor), divisor)
