"""Forecast each content type's daily audience as a recent level times a weekday factor."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    datediff,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    weekday,
    when,
    zeroifnull,
)

from viewlens.periods import Period

HORIZON_DAYS = 7
LEVEL_HALF_LIFE_DAYS = 7
# Prior weight, in viewers, for shrinking a type's weekday seasonality towards that of all types.
SHARED_PATTERN_WEIGHT = 200


def _fill_calendar(audience: DataFrame, history: Period) -> DataFrame:
    """Return a row per known type and day of the history and horizon, filling gaps with 0."""
    days = sequence(
        lit(history.first), lit(history.last + timedelta(days=HORIZON_DAYS))
    )
    return (
        audience.groupBy("Type")
        .agg(
            F.min("Date").alias("first_seen"),
            map_from_entries(collect_list(struct("Date", "viewers"))).alias(
                "viewers_on"
            ),
        )
        .filter(col("first_seen") <= history.last)
        .withColumn("Date", explode(days))
        .withColumn("viewers", zeroifnull(try_element_at("viewers_on", "Date")))
        .select("Type", "Date", "viewers")
    )


def forecast_audience(audience: DataFrame, history: Period) -> DataFrame:
    """Return actuals, a historical mean baseline and the forecast for the week after ``history``.

    ``audience`` has one row per day and type, so window sizes are bounded by the date range.
    """
    observed = when(history.contains("Date"), col("viewers"))
    by_type = Window.partitionBy("Type")
    by_weekday = Window.partitionBy(weekday("Date"))
    by_type_weekday = Window.partitionBy("Type", weekday("Date"))

    baseline = when(observed.isNotNull(), col("baseline"))
    shared_factor = try_divide(
        F.sum(observed).over(by_weekday), F.sum(baseline).over(by_weekday)
    )
    factor = (
        F.sum(observed).over(by_type_weekday) + SHARED_PATTERN_WEIGHT * shared_factor
    ) / (F.sum(baseline).over(by_type_weekday) + SHARED_PATTERN_WEIGHT)
    age_days = datediff(lit(history.last), "Date")
    weight = when(observed.isNotNull(), 0.5 ** (age_days / LEVEL_HALF_LIFE_DAYS))
    level = try_divide(
        F.sum(weight * observed).over(by_type),
        F.sum(weight * col("factor")).over(by_type),
    )
    return (
        _fill_calendar(audience, history)
        .withColumn("baseline", avg(observed).over(by_type))
        .withColumn("factor", factor)
        .withColumn("forecast", zeroifnull(level * col("factor")))
        .filter(col("Date") > history.last)
        .drop("factor")
    )
