"""Daily viewing patterns per contract.

Views are first aggregated to one entry per contract and day, so the data held per contract is
bounded by the number of days, regardless of its record count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    date_sub,
    datediff,
    get,
    median,
    posexplode,
    sort_array,
    zeroifnull,
)

from viewlens.operators.ranking import leader
from viewlens.operators.viewing import seconds_watched


def active_days(views: DataFrame) -> DataFrame:
    """Collect each contract's distinct viewing dates into an ascending ``days`` array."""
    return views.groupBy("Contract").agg(sort_array(collect_set("Date")).alias("days"))


def compute_streaks(views: DataFrame) -> DataFrame:
    """Compute each contract's active days, longest streak and longest gap in a single shuffle."""
    days = active_days(views).select(
        "Contract", "days", posexplode("days").alias("day_no", "Date")
    )
    # Gaps and islands: date minus array index is constant within a streak, so it identifies it.
    streak_key = date_sub("Date", col("day_no"))
    gap_days = datediff(get("days", col("day_no") + 1), "Date") - 1
    streaks = days.groupBy("Contract", streak_key).agg(
        count("*").alias("length"),
        F.min("Date").alias("start"),
        F.max("Date").alias("end"),
        F.max(gap_days).alias("break_after"),
    )
    return streaks.groupBy("Contract").agg(
        F.sum("length").cast("int").alias("active_days"),
        F.min("start").alias("first_date"),
        F.max("end").alias("last_date"),
        F.max("length").cast("int").alias("longest_streak"),
        leader("length", "start")["start"].alias("streak_start"),
        zeroifnull(F.max("break_after")).alias("longest_break"),
    )


def find_outlier_days(
    views: DataFrame, min_days: int = 7, mad_threshold: float = 15
) -> DataFrame:
    """Find days with viewing time more than ``mad_threshold`` MADs above the contract's median."""
    daily_totals = views.groupBy("Contract", "Date").agg(
        seconds_watched().alias("seconds")
    )
    contract_window = Window.partitionBy("Contract")
    deviation = col("seconds") - col("median_seconds")
    mad = col("mad_seconds")
    return (
        daily_totals.withColumn("days", count("*").over(contract_window))
        .filter(col("days") >= min_days)
        .withColumn("median_seconds", median("seconds").over(contract_window))
        .withColumn("mad_seconds", median(F.abs(deviation)).over(contract_window))
        .filter((mad > 0) & (deviation > mad_threshold * mad))
        .withColumn("score", deviation / mad)
        .drop("days")
    )
