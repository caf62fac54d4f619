"""Data quality audits of daily deliveries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_format,
    lit,
    when,
    zeroifnull,
)

from viewlens.functions.text import is_blank
from viewlens.functions.times import utc_date
from viewlens.operators.search import ENTER, QUIT
from viewlens.operators.search_deliveries import delay_days, deduplicate_events
from viewlens.periods import Period, date_spine, in_periods


def audit_search_folders(events: DataFrame) -> DataFrame:
    """Count duplicate, late, future-dated and incomplete rows per daily folder."""
    event_date = utc_date(col("event_time"))
    action = col("category")
    quality_checks = {
        "late_rows": event_date < col("folder_date"),
        "future_rows": event_date > col("folder_date"),
        "untimed_rows": col("event_time").isNull(),
        "anonymous_rows": col("user_id").isNull(),
        "blank_keywords": is_blank(col("keyword")),
        "odd_actions": action.isNull() | ~action.isin(ENTER, QUIT),
    }
    folder_counts = events.groupBy("folder_date").agg(
        count("*").alias("row_count"),
        *[
            count_if(condition).alias(name)
            for name, condition in quality_checks.items()
        ],
    )
    new_event_counts = (
        events.groupBy("event_id")
        .agg(F.min("folder_date").alias("folder_date"))
        .groupBy("folder_date")
        .agg(count("*").alias("new_events"))
    )
    duplicate_count = col("row_count") - zeroifnull("new_events")
    return folder_counts.join(new_event_counts, "folder_date", "left").select(
        "folder_date",
        "row_count",
        duplicate_count.alias("repeated_rows"),
        *quality_checks,
    )


def arrival_delays(deliveries: DataFrame) -> DataFrame:
    """Count distinct events by event date and delay in days until first arrival."""
    counts = (
        deduplicate_events(deliveries)
        .groupBy("event_date", delay_days().alias("delay_days"))
        .agg(count("*").alias("events"))
    )
    has_known_delay = col("delay_days").isNotNull()
    event_count = F.sum(when(has_known_delay, col("events")))
    day_window = Window.partitionBy("event_date")
    arrived_share = event_count.over(
        day_window.orderBy("delay_days")
    ) / event_count.over(day_window)
    return counts.withColumn("arrived_share", when(has_known_delay, arrived_share))


def day_coverage(
    source: str, df: DataFrame, date_col: Column, periods: Sequence[Period]
) -> DataFrame:
    """Classify each requested or delivered date as 'present', 'missing' or 'unrequested'."""
    delivered = df.select(date_col.alias("Date"), lit(1).alias("rows")).dropna()
    requested = date_spine(df.sparkSession, periods).withColumn("rows", lit(0))
    status = (
        when(~in_periods("Date", periods), "unrequested")
        .when(col("row_count") > 0, "present")
        .otherwise("missing")
    )
    return (
        delivered.unionByName(requested)
        .groupBy("Date")
        .agg(F.sum("rows").alias("row_count"))
        .select(
            lit(source).alias("source"),
            "Date",
            date_format("Date", "yyyyMMdd").alias("day_name"),
            "row_count",
            status.alias("status"),
        )
    )
