"""Single-pass approximate quantiles and heavy hitters with bounded memory per task."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, percentile_approx

from viewlens.operators.partitions import task_group

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_duration_quantiles(
    views_df: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate duration quantiles per day and content type, within a relative ``rank_error``."""
    accuracy = math.ceil(1 / rank_error)
    estimates = percentile_approx("TotalDuration", list(QUANTILES.values()), accuracy)
    return (
        views_df.filter(col("TotalDuration").isNotNull())
        .groupBy("Date", "Type")
        .agg(
            count("*").alias("records"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def find_frequent_keywords(
    submits_df: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find all keywords that account for at least ``min_share`` of a period's submits.

    No keyword below ``min_share - tolerance`` is returned. A frequent-items sketch with m counters
    has an error below 3.5 / m of its input count. The sketch is sized for half the tolerance, and
    the threshold is set at the midpoint of the tolerance range.
    """
    num_counters = math.ceil(3.5 / (tolerance / 2))
    max_keywords = math.ceil(1 / (min_share - tolerance))
    partial_sketches_df = (
        submits_df.select("period", "keyword", task_group())
        .groupBy("period", "task_group")
        .agg(
            expr(f"approx_top_k_accumulate(keyword, {num_counters})").alias("sketch"),
            count("*").alias("submits"),
        )
    )
    combine_expr = f"approx_top_k_combine(sketch, {num_counters})"
    top_k_df = partial_sketches_df.groupBy("period").agg(
        expr(f"approx_top_k_estimate({combine_expr}, {max_keywords})").alias("top"),
        F.sum("submits").alias("period_submits"),
    )
    return top_k_df.select(
        "period", inline("top").alias("keyword", "estimate"), "period_submits"
    ).filter(col("estimate") >= (min_share - tolerance / 2) * col("period_submits"))
