"""Arithmetic on timezone-naive (``TIMESTAMP_NTZ``) timestamps.

Spark's ``date_trunc`` and ``timestamp_diff`` convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These functions use plain subtraction instead, so
results are independent of the session time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, floor, least, lit

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def event_time(*candidates: Column | str) -> Column:
    """Return the first non-null candidate as a timestamp, casting dates to the start of the day."""
    return coalesce(
        *(_to_column(candidate).cast("timestamp_ntz") for candidate in candidates)
    )


def time_bucket(time: Column | str, width: timedelta) -> Column:
    """Return the index of the bucket containing ``time``. ``width`` must be whole seconds."""
    seconds = (_to_column(time) - expr(_ORIGIN)).cast("long")
    return floor(seconds / width.total_seconds())


def bucket_start(index: Column | str, width: timedelta) -> Column:
    """Return the start timestamp for a bucket index from ``time_bucket``."""
    return expr(_ORIGIN) + lit(width) * _to_column(index)


def minute_bucket(time: Column | str) -> Column:
    """Truncate ``time`` to the minute."""
    return bucket_start(time_bucket(time, MINUTE), MINUTE)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed seconds from ``start`` to ``end`` as an exact decimal."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)")


def to_hours(seconds: Column | str) -> Column:
    """Convert exact decimal seconds to fractional hours."""
    return _to_column(seconds).cast("double") / HOUR.total_seconds()


def elapsed(start: Column | str, end: Column | str, unit: timedelta = HOUR) -> Column:
    """Return the signed, fractional duration from ``start`` to ``end``, measured in ``unit``."""
    microseconds = (seconds_between(start, end) * 1_000_000).cast("long")
    return microseconds / (unit / MICROSECOND)


def capped_window_end(
    start: Column | str, length: timedelta, cap: Column | str
) -> Column:
    """Return the earlier of ``start + length`` and ``cap``, ignoring a null cap."""
    return least(_to_column(start) + length, _to_column(cap))
