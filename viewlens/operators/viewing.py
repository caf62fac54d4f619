"""Aggregate viewing records into one profile per contract.

A *view* is a record with a valid contract and a known app. Records are not deduplicated.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    dayofmonth,
    lit,
    struct,
    when,
    zeroifnull,
)

from viewlens.functions import content
from viewlens.functions.content import ACTIVENESS_THRESHOLD, TYPE_COLUMNS
from viewlens.functions.times import month_start

METRICS = (*TYPE_COLUMNS.values(), "Log_count")
KEY_METRICS = ("seconds", "most_watch", "log_count")


def unnest_source(viewing_log: DataFrame) -> DataFrame:
    """Flatten the ``_source`` struct and rename ``file_date`` to ``Date``."""
    return (
        viewing_log.withColumnRenamed("file_date", "Date")
        .select("*", "_source.*")
        .drop("_source")
    )


def filter_valid_contracts(records: DataFrame) -> DataFrame:
    """Drop records without a valid customer contract."""
    return records.filter(content.is_customer(col("Contract")))


def classify_content(records: DataFrame) -> DataFrame:
    """Add the content ``Type`` and drop unknown apps, using a filter pushed down to the scan."""
    app = col("AppName")
    known_app_records = records.filter(app.isin(*content.KNOWN_APPS))
    return known_app_records.withColumn("Type", content.content_type(app))


def extract_views(viewing_log: DataFrame) -> DataFrame:
    """Extract the views from a nested viewing log."""
    return classify_content(filter_valid_contracts(unnest_source(viewing_log)))


def seconds_watched(among: Column | None = None) -> Column:
    """Sum the durations of all rows, or of rows matching ``among``, defaulting to 0."""
    duration = col("TotalDuration")
    return zeroifnull(F.sum(duration if among is None else when(among, duration)))


def seconds_per_type(
    type_columns: Mapping[str, str] = TYPE_COLUMNS, among: Column | None = None
) -> list[Column]:
    """Return aggregates that pivot viewing time by type, including types with no views."""
    condition = lit(True) if among is None else among
    return [
        seconds_watched(condition & (col("Type") == content_type)).alias(column)
        for content_type, column in type_columns.items()
    ]


def daily_type_duration(views: DataFrame) -> DataFrame:
    """Sum viewing time per (Contract, Type, Date); null if all durations are null."""
    grouped = views.groupBy("Contract", "Type", "Date")
    return grouped.agg(F.sum("TotalDuration").alias("TotalDuration"))


def type_totals(views: DataFrame) -> DataFrame:
    """Sum each contract's viewing time per type."""
    return views.groupBy("Contract").agg(*seconds_per_type())


def month_of_view() -> Column:
    """Return the ``month`` grouping column for use with ``monthly_metric_aggregates``."""
    return month_start("Date").alias("month")


def monthly_metric_aggregates() -> list[Column]:
    """Return aggregates for a single month's views: viewing time per type and ``Log_count``.

    ``Log_count`` counts distinct (type, day) pairs. Each type's active days are encoded as a
    bitmask, so the distinct count supports partial aggregation: each task emits one small row per
    contract, even for heavily skewed contracts, and no (contract, type, day) rows are shuffled.
    """
    day_bit = call_function("shiftleft", lit(1).cast("long"), dayofmonth("Date"))
    days_per_type = [
        bit_count(bit_or(when(col("Type") == content_type, day_bit).otherwise(0)))
        for content_type in TYPE_COLUMNS
    ]
    return [*seconds_per_type(), sum(days_per_type).cast("long").alias("Log_count")]


def monthly_metrics(views: DataFrame) -> DataFrame:
    """Compute viewing time per type and ``Log_count`` for each contract and calendar month."""
    return views.groupBy(month_of_view(), "Contract").agg(*monthly_metric_aggregates())


def sum_metrics(metrics: DataFrame) -> DataFrame:
    """Sum each contract's metrics. Its input rows must cover non-overlapping days."""
    return metrics.groupBy("Contract").agg(
        *[F.sum(name).alias(name) for name in METRICS]
    )


def watch_profile(views: DataFrame) -> DataFrame:
    """Compute each contract's viewing time per type and ``Log_count`` from views or daily sums."""
    return sum_metrics(monthly_metrics(views))


def label_profile(
    metrics: DataFrame, threshold: int = ACTIVENESS_THRESHOLD
) -> DataFrame:
    """Add the most-watched type, customer taste and activity level to the metrics."""
    return metrics.select(
        *[name for name in metrics.columns if name not in METRICS],
        *TYPE_COLUMNS.values(),
        content.most_watch().alias("most_watch"),
        content.customer_taste().alias("customer_taste"),
        "Log_count",
        content.activity_level(col("Log_count"), threshold).alias(
            "customer_activeness"
        ),
    )


def contract_profiles(
    views: DataFrame, threshold: int = ACTIVENESS_THRESHOLD
) -> DataFrame:
    """Build one labelled profile per contract."""
    return label_profile(watch_profile(views), threshold)


def key_figures(viewing_log: DataFrame) -> DataFrame:
    """Return each contract's total seconds, most-watched type and distinct (type, day) count."""
    metric_cols = content.total_seconds(), content.most_watch(), col("Log_count")
    return (
        watch_profile(extract_views(viewing_log))
        .select("Contract", *metric_cols)
        .toDF("Contract", *KEY_METRICS)
    )


def diff_metrics(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return contracts whose key metrics differ, each labelled 'insert', 'update' or 'delete'."""
    old, new = (
        metrics.select("Contract", struct(*KEY_METRICS).alias(side))
        for metrics, side in ((old, "old"), (new, "new"))
    )
    change_type = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .otherwise("update")
    )
    comparison_cols = [
        col(side)[name].alias(f"{side}_{name}")
        for name in KEY_METRICS
        for side in ("old", "new")
    ]
    return (
        old.join(new, "Contract", "full")
        .filter("old IS DISTINCT FROM new")
        .select("Contract", change_type.alias("change"), *comparison_cols)
    )
