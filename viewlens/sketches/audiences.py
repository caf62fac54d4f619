"""Approximate distinct counts of viewers and searchers using persistable, mergeable sketches.

IDs are hashed first because the sketches would otherwise ignore empty-string IDs.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from viewlens.functions.times import month_start, week_start
from viewlens.operators.partitions import task_group
from viewlens.operators.search import filter_signed_in

# 2^14 entries give both HLL and theta sketches a standard error of about 0.8%.
LOG2_ENTRIES = 14
ALL_TYPES = "ALL"


def viewer_sketches(views_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of contracts (at most 16 KiB) per day and content type."""
    sketch = hll_sketch_agg(xxhash64("Contract"), LOG2_ENTRIES)
    return views_df.groupBy("Date", "Type").agg(sketch.alias("sketch"))


def estimate_viewer_reach(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct contracts per day, week and month, by content type and overall."""
    grains = {
        "day": col("Date"),
        "week": week_start("Date"),
        "month": month_start("Date"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in grains.items()
    ]
    return (
        sketches_df.select("Type", "sketch", inline(array(*periods)))
        .withColumn("Type", explode(array("Type", lit(ALL_TYPES))))
        .groupBy("grain", "period_start", "Type")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("reach"))
    )


def searcher_sketches(submits_df: DataFrame) -> DataFrame:
    """Build a theta sketch of users (at most 256 KiB) per period and genre for intersections."""
    return (
        filter_signed_in(submits_df)
        .select("period", "genre", "user_id", task_group())
        .groupBy("period", "genre", "task_group")
        .agg(theta_sketch_agg(xxhash64("user_id"), LOG2_ENTRIES).alias("sketch"))
        .groupBy("period", "genre")
        .agg(theta_union_agg("sketch", LOG2_ENTRIES).alias("sketch"))
    )


def estimate_audience_overlap(
    sketches_df: DataFrame, period_a: str, period_b: str
) -> DataFrame:
    """Estimate the number of shared users for every pair of genres across two periods.

    The Cartesian product is intentional. Its size depends on the number of genres, not log volume.
    """
    a, b = period_a.lower(), period_b.lower()
    left_df, right_df = (
        sketches_df.filter(col("period") == period).select(
            col("genre").alias(f"genre_{suffix}"),
            col("sketch").alias(f"sketch_{suffix}"),
            theta_sketch_estimate("sketch").alias(f"users_{suffix}"),
        )
        for period, suffix in ((period_a, a), (period_b, b))
    )
    right_genres = right_df.agg(collect_list(f"genre_{b}")).scalar()
    overlap = theta_sketch_estimate(theta_intersection(f"sketch_{a}", f"sketch_{b}"))
    return (
        left_df.withColumn("headings", right_genres)
        .withColumn(f"genre_{b}", explode("headings"))
        .join(right_df, f"genre_{b}")
        .select(
            f"genre_{a}",
            f"genre_{b}",
            f"users_{a}",
            f"users_{b}",
            overlap.alias("users_both"),
        )
    )
