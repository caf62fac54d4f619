"""Deduplicate search events and derive event dates for late-arriving data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, datediff, when, zeroifnull

from viewlens.functions.times import utc_date

EVENT_KEY_COLUMNS = ("event_id", "event_time", "user_id", "keyword", "category")
# Device timestamps are trusted for events that arrive up to this many days late.
MAX_DELAY_DAYS = 7


def delay_days() -> Column:
    """Return days from an event's UTC date to ``first_folder``; null outside the trusted range."""
    delay = datediff("first_folder", utc_date(col("event_time")))
    return when(delay.between(0, MAX_DELAY_DAYS), delay)


def deduplicate_events(raw_events: DataFrame) -> DataFrame:
    """Return one row per event, with its first arrival date, event date and delivery count."""
    events = raw_events.groupBy(*EVENT_KEY_COLUMNS).agg(
        F.min("folder_date").alias("first_folder"), count("*").alias("deliveries")
    )
    event_date = date_sub("first_folder", zeroifnull(delay_days())).alias("event_date")
    return events.select(*EVENT_KEY_COLUMNS, "first_folder", event_date, "deliveries")
