"""Time-zone-independent arithmetic on ``timestamp_ntz`` columns.

``date_format``, ``date_trunc`` and ``timestampdiff`` convert these values through the session time
zone, which shifts any that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, pmod

MINUTE = 60
HOUR = 60 * MINUTE
DAY_SECONDS = 24 * HOUR

MIN_TIMESTAMP = datetime(1, 1, 1)
MAX_TIMESTAMP = datetime(9999, 12, 31, 23, 59, 59)


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def moment(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal truncated to whole seconds."""
    return lit(value.isoformat(" ", "seconds")).cast("timestamp_ntz")


def calendar_day(day: date | None) -> Column:
    """Return a date literal. Unlike ``lit``, this supports years before 1000."""
    return lit(day and day.isoformat()).cast("date")


def is_in_days(day: Column | str, days: Iterable[date]) -> Column:
    return as_column(day).isin(list(map(calendar_day, days)))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (as_column(end) - as_column(start)).cast("long")


def plus_seconds(column: Column | str, seconds: Column | int) -> Column:
    return as_column(column) + expr("INTERVAL '1' SECOND") * seconds


def seconds_since_year_one(column: Column | str) -> Column:
    """Return the number of seconds since 0001-01-01 00:00:00."""
    return seconds_between(moment(MIN_TIMESTAMP), column)


def floor_time(column: Column | str, bucket_seconds: int) -> Column:
    """Round a timestamp down to the start of its bucket, with buckets aligned to midnight."""
    return plus_seconds(
        column, -pmod(seconds_since_year_one(column), lit(bucket_seconds))
    )


def day_of(column: Column | str) -> Column:
    return as_column(column).cast("date")


def to_midnight(day: Column | str) -> Column:
    return as_column(day).cast("timestamp_ntz")


def format_time(column: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, or a date as ``yyyy-MM-dd``."""
    return as_column(column).cast("string")


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time.min)


def end_of_day(day: date) -> datetime:
    return datetime.combine(day, time(23, 59, 59))


def build_day_filter(column: str, days: Iterable[date]) -> Column:
    """Build a filter for the given days, with a range predicate for Parquet row group pruning."""
    days = sorted(days)
    if not days:
        return lit(False)
    in_range = col(column).between(
        moment(start_of_day(days[0])), moment(end_of_day(days[-1]))
    )
    return in_range & is_in_days(day_of(column), days)
