"""Audience metrics over time: daily series, rolling active counts, retention and churn."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    when,
    zeroifnull,
)

from viewlens.functions.times import month_start, week_start
from viewlens.operators.joins import with_grand_totals
from viewlens.operators.viewing import seconds_watched
from viewlens.viewing.habits import active_days

ACTIVE_WINDOW_DAYS = (1, 7, 28)
LIFECYCLE_STATES = ("new", "retained", "returned", "lapsed")


def compute_daily_audience(views: DataFrame) -> DataFrame:
    """Compute distinct ``viewers`` and total ``seconds`` per day and content type."""
    return views.groupBy("Date", "Type").agg(
        count_distinct("Contract").alias("viewers"), seconds_watched().alias("seconds")
    )


def compute_daily_measures(views: DataFrame) -> DataFrame:
    """Return the daily audience with daily share, month-to-date total and week-over-week change."""
    day_window = Window.partitionBy("Date")
    month_to_date_window = Window.partitionBy("Type", month_start("Date")).orderBy(
        "Date"
    )
    week_lag_window = (
        Window.partitionBy("Type").orderBy(unix_date("Date")).rangeBetween(-7, -7)
    )
    return compute_daily_audience(views).withColumns(
        {
            "day_share": try_divide("seconds", F.sum("seconds").over(day_window)),
            "month_to_date": F.sum("seconds").over(month_to_date_window),
            "week_change": col("seconds") - F.sum("seconds").over(week_lag_window),
        }
    )


def count_rolling_active_contracts(views: DataFrame) -> DataFrame:
    """Compute exact distinct contract counts over trailing 1, 7 and 28-day windows for each day.

    On any day, a contract is counted once, by its latest visit. Visits are pre-aggregated by date
    and days until the next visit, and only those counts are exploded over the following days. This
    avoids duplicating each contract for every day of a window.
    """
    max_window_days = max(ACTIVE_WINDOW_DAYS)
    next_visit = get("days", col("visit_no") + 1)
    visit_counts = (
        active_days(views)
        .select("days", posexplode("days").alias("visit_no", "visit"))
        .groupBy(
            "visit",
            least(datediff(next_visit, "visit"), lit(max_window_days)).alias("stays"),
        )
        .agg(
            F.count("*").alias("contracts"),
            count_if(col("visit_no") == 0).alias("firsts"),
        )
    )
    # Exploding each count through the last day also produces rows for days with no activity.
    exploded_counts = with_grand_totals(
        visit_counts, last_day=F.max("visit")
    ).withColumn("age", explode(sequence(lit(0), datediff("last_day", "visit"))))
    age = col("age")
    active_counts = [
        F.sum(when((age < days) & (age < col("stays")), col("contracts")).otherwise(0))
        for days in ACTIVE_WINDOW_DAYS
    ]
    return (
        exploded_counts.groupBy(date_add("visit", age).alias("Date"))
        .agg(
            *[
                count.alias(f"active_{days}d")
                for count, days in zip(active_counts, ACTIVE_WINDOW_DAYS)
            ],
            F.sum(when(age == 0, col("firsts")).otherwise(0)).alias("new_contracts"),
        )
        .withColumn("stickiness", try_divide("active_1d", "active_28d"))
    )


def build_retention_cohorts(views: DataFrame) -> DataFrame:
    """Compute weekly retention through the end of the log, with cohorts by first active week."""
    active_weeks = active_days(views.withColumn("Date", week_start("Date")))
    counts = (
        active_weeks.select(
            col("days")[0].alias("cohort_week"), explode("days").alias("week")
        )
        .groupBy("cohort_week", "week")
        .count()
    )
    cohorts = counts.groupBy("cohort_week").agg(
        map_from_entries(collect_list(struct("week", "count"))).alias("contracts_in"),
        F.max("week").alias("week"),
    )
    retention_weeks = sequence("cohort_week", "last_week", expr("INTERVAL 7 DAYS"))
    return (
        with_grand_totals(cohorts, last_week=F.max("week"))
        .select("*", posexplode(retention_weeks).alias("week_offset", "later_week"))
        .select(
            "cohort_week",
            "week_offset",
            try_element_at("contracts_in", "cohort_week").alias("cohort_size"),
            zeroifnull(try_element_at("contracts_in", "later_week")).alias("retained"),
        )
        .withColumn("retention", col("retained") / col("cohort_size"))
    )


def compute_weekly_lifecycle(views: DataFrame) -> DataFrame:
    """Count active (new, retained or returned) and lapsed contracts per week."""
    week, week_index = col("week"), col("week_no")
    days_since_prev = datediff(week, get("days", week_index - 1))
    days_until_next = datediff(get("days", week_index + 1), week)
    active_state = (
        when(week_index == 0, "new")
        .when(days_since_prev == 7, "retained")
        .otherwise("returned")
    )
    active_event = struct(week, active_state.alias("state"))
    lapse_event = struct(date_add(week, 7).alias("week"), lit("lapsed").alias("state"))
    events = when(days_until_next == 7, array(active_event)).otherwise(
        array(active_event, lapse_event)
    )
    weekly_counts = (
        active_days(views.withColumn("Date", week_start("Date")))
        .select("days", posexplode("days").alias("week_no", "week"))
        .select(inline(events))
        .groupBy("week")
        .agg(
            count_if(col("state") != "lapsed").alias("active_contracts"),
            *[
                count_if(col("state") == s).alias(f"{s}_contracts")
                for s in LIFECYCLE_STATES
            ],
        )
    )
    last_active_week = F.max(when(col("active_contracts") > 0, week))
    observed_weeks = with_grand_totals(
        weekly_counts, last_week=last_active_week
    ).filter("week <= last_week")
    return observed_weeks.drop("last_week")
