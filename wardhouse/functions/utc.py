"""Date and time arithmetic in UTC. Unlike Spark's built-in date functions, these ignore the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000


def time_bucket(instant: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(instant) / bucket_seconds)


def date_of(instant: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(instant, SECONDS_PER_DAY).cast("int"))


def month_of(instant: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(date_of(instant), "month")


def hour_of(instant: Column | str) -> Column:
    """Truncate the timestamp to the hour."""
    return F.timestamp_seconds(
        time_bucket(instant, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def start_of_day(day: Column | str) -> Column:
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, rounded down."""
    return F.floor(micros_between(start, end) / MICROS_PER_SECOND)
