"""Sessionize each user's search events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lag, lower, when

from viewlens.functions.times import MICROS_PER_SECOND, micros_between, time_bucket
from viewlens.operators.search import ENTER, QUIT, is_action
from viewlens.operators.search_deliveries import EVENT_KEY_COLUMNS

SESSION_GAP_SECONDS = 1_800


def _session_starts(bucketed_events: DataFrame, gap_seconds: int) -> DataFrame:
    """Return (user_id, slot, session_start) for each time bucket in which a user has events."""
    bucket_bounds = bucketed_events.groupBy("user_id", "slot").agg(
        F.min("event_time").alias("opens"), F.max("event_time").alias("closes")
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    idle_micros = micros_between(lag("closes").over(user_window), col("opens"))
    is_new_session = idle_micros.isNull() | (
        idle_micros > gap_seconds * MICROS_PER_SECOND
    )
    return bucket_bounds.withColumn(
        "new_start", when(is_new_session, col("opens"))
    ).select(
        "user_id", "slot", F.max("new_start").over(user_window).alias("session_start")
    )


def sessionize(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Return one row per session, splitting a user's distinct events at gaps over ``gap_seconds``.

    Events are assigned to time buckets as wide as the gap, so a session can only start at a
    bucket's first event. The window that finds session starts therefore runs over a user's buckets
    rather than their events, and the metrics are plain aggregates. This avoids skew from a shared
    account whose session never ends.
    """
    bucketed_events = (
        events.select(*EVENT_KEY_COLUMNS)
        .dropna(subset=["user_id", "event_time"])
        .distinct()
        .withColumn("slot", time_bucket(col("event_time"), gap_seconds))
    )
    event_times = events.select("user_id", "event_time").dropna()
    session_starts = _session_starts(
        event_times.withColumn("slot", time_bucket(col("event_time"), gap_seconds)),
        gap_seconds,
    )
    return (
        bucketed_events.join(session_starts, ["user_id", "slot"])
        .groupBy("user_id", "session_start")
        .agg(
            F.max("event_time").alias("session_end"),
            count("*").alias("events"),
            count_if(is_action(ENTER)).alias("enters"),
            count_if(is_action(QUIT)).alias("quits"),
            count_distinct(lower("keyword")).alias("keywords"),
        )
    )
