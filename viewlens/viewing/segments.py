"""Contract segmentation by favourite type, taste and activeness."""

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    grouping_id,
    inline,
    least,
    lit,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from viewlens.functions.content import TYPE_COLUMNS, most_watch, total_seconds
from viewlens.functions.trend import trend_path, trending_type
from viewlens.operators.ranking import with_running_totals
from viewlens.operators.viewing import seconds_per_type, type_totals
from viewlens.periods import Period, in_periods

SEGMENT_COLUMNS = ("most_watch", "customer_taste", "customer_activeness")
ALL = "ALL"


def build_segment_cube(profiles: DataFrame) -> DataFrame:
    """Build a cube of contract counts and viewing time over the three segment dimensions.

    Rolled-up dimensions are labelled 'ALL'. Profiles are pre-aggregated to a few hundred segments,
    so they are not duplicated for each of the eight grouping sets.
    """
    segment_totals = profiles.groupBy(*SEGMENT_COLUMNS).agg(
        count("*").alias("contracts"), F.sum(total_seconds()).alias("seconds")
    )
    cube = segment_totals.cube(*SEGMENT_COLUMNS).agg(
        F.sum("contracts").alias("contracts"),
        F.sum("seconds").alias("seconds"),
        grouping_id().alias("grouping"),
    )
    total_contracts = F.sum("contracts").over(Window.partitionBy("grouping"))
    return cube.select(
        *[coalesce(name, lit(ALL)).alias(name) for name in SEGMENT_COLUMNS],
        "contracts",
        "seconds",
        (col("seconds") / col("contracts")).alias("mean_seconds"),
        (col("contracts") / total_contracts).alias("contract_share"),
    )


def sweep_activeness_thresholds(profiles: DataFrame) -> DataFrame:
    """Count highly active contracts using each distinct ``Log_count`` as the threshold.

    The unpartitioned windows cover only the distinct counts: at most five rows per day of the log.
    """
    counts = profiles.groupBy(col("Log_count").alias("threshold")).agg(
        count("*").alias("contracts"), F.sum(total_seconds()).alias("seconds")
    )
    window = Window.orderBy("threshold")
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals_above = {
        name: zeroifnull(F.sum(name).over(following_window))
        for name in ("contracts", "seconds")
    }
    return counts.select(
        "threshold",
        totals_above["contracts"].alias("high_contracts"),
        (totals_above["contracts"] / F.sum("contracts").over(full_window)).alias(
            "contract_share"
        ),
        try_divide(totals_above["seconds"], F.sum("seconds").over(full_window)).alias(
            "time_share"
        ),
    )


def compute_favourite_shift(views: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Compare the favourite content type between two periods for contracts active in both."""
    periods_by_suffix = dict(zip("ab", periods, strict=True))
    columns = {
        suffix: {
            content_type: f"{column}_{suffix}"
            for content_type, column in TYPE_COLUMNS.items()
        }
        for suffix in periods_by_suffix
    }
    aggregates = []
    for suffix, period in periods_by_suffix.items():
        aggregates += seconds_per_type(columns[suffix], among=period.contains("Date"))
        aggregates.append(bool_or(period.contains("Date")).alias(f"watched_{suffix}"))
    totals = (
        views.filter(in_periods("Date", periods)).groupBy("Contract").agg(*aggregates)
    )

    favourites = col("most_watch_a"), col("most_watch_b")
    return (
        totals.filter("watched_a AND watched_b")
        .select(
            "Contract",
            *[
                most_watch(columns[suffix]).alias(f"most_watch_{suffix}")
                for suffix in periods_by_suffix
            ],
            *[
                total_seconds(columns[suffix]).alias(f"seconds_{suffix}")
                for suffix in periods_by_suffix
            ],
        )
        .withColumn("Trending_type", trending_type(*favourites))
        .withColumn("Previous", trend_path(*favourites))
    )


def compute_type_affinities(views: DataFrame) -> DataFrame:
    """Compute confidence and lift for each ordered pair of types watched by the same contract.

    The content types are known in advance, so all counts are computed in a single aggregation.
    """

    def count_contracts_with(*content_types: str) -> Column:
        return count_if(
            least(lit(True), *[col(TYPE_COLUMNS[t]) != 0 for t in content_types])
        )

    pair_structs = [
        struct(
            lit(a).alias("type_a"),
            lit(b).alias("type_b"),
            count_contracts_with(a).alias("contracts_a"),
            count_contracts_with(b).alias("contracts_b"),
            count_contracts_with(*sorted((a, b))).alias("contracts_both"),
        )
        for a, b in permutations(TYPE_COLUMNS, 2)
    ]
    counts = type_totals(views).agg(
        count("*").alias("everyone"), array(*pair_structs).alias("table")
    )
    return (
        counts.select("everyone", inline("table"))
        .filter("contracts_both > 0")
        .withColumn("confidence", col("contracts_both") / col("contracts_a"))
        .withColumn("lift", col("confidence") * col("everyone") / col("contracts_b"))
        .drop("everyone")
    )


def draw_stratified_sample(
    profiles: DataFrame, downsample_factor: int = 20, seed: int = 0
) -> DataFrame:
    """Sample one in ``downsample_factor`` contracts from each (favourite, activeness) segment.

    Every segment contributes at least one row. The contracts with the smallest seeded hashes are
    selected, so the sample is independent of row order and partitioning. ``weight`` is the number
    of contracts that each row represents.
    """
    strata_columns = ["most_watch", "customer_activeness"]
    columns = ["Contract", *strata_columns, "seconds"]
    hashed_profiles = profiles.withColumn("seconds", total_seconds()).select(
        *columns, xxhash64(lit(seed), "Contract").alias("lot")
    )
    sample_size = greatest(lit(1), F.round(col("place_total") / downsample_factor))
    return (
        with_running_totals(
            hashed_profiles, strata_columns, ["lot", "Contract"], place=lit(1)
        )
        .filter(col("place") <= sample_size)
        .select(*columns, (col("place_total") / sample_size).alias("weight"))
    )
