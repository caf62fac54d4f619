"""Date and time expressions that are independent of the session time zone."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    nullif,
    regexp_extract,
    timestamp_seconds,
    trunc,
    try_to_date,
    unix_micros,
    unix_seconds,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return a timestamp's bucket index, using epoch-aligned buckets of ``bucket_seconds``."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        time_bucket(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def week_start(date: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date, "week")


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first of its month, keeping months in different years distinct."""
    return trunc(date, "month")


def parse_date_from_name(name: Column, suffix: str = "") -> Column:
    """Parse a name that is exactly a valid ``yyyymmdd`` date plus ``suffix``, else return null."""
    digits = regexp_extract(name, rf"\A([0-9]{{8}}){re.escape(suffix)}\z", 1)
    return try_to_date(nullif(digits, lit("")), "yyyyMMdd")
