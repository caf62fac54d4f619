"""Device (set-top box) usage per contract, and households inferred from shared devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, lit, zeroifnull

from viewlens.operators.components import connected_components, with_component
from viewlens.operators.joins import with_group_aggregates
from viewlens.operators.ranking import leader
from viewlens.operators.viewing import contract_profiles, daily_type_duration
from viewlens.storage.workspace import materialize


def compute_device_usage(views: DataFrame) -> DataFrame:
    """Compute each contract's total, peak daily and shared device counts and its most-used device.

    The shared count is the total minus the single-owner devices. This avoids a join on ``Mac``,
    where a placeholder address reported by many contracts would become a hot key.
    """
    usage = materialize(
        views.groupBy("Contract", "Mac").agg(
            count("*").alias("views"), collect_set("Date").alias("days")
        )
    )
    has_device = col("Mac").isNotNull()
    contracts = usage.groupBy("Contract").agg(
        count("Mac").alias("boxes"),
        leader("views", "Mac", among=has_device)["Mac"].alias("main_box"),
    )
    daily_peaks = (
        usage.filter(has_device)
        .select("Contract", explode("days").alias("Date"))
        .groupBy("Contract", "Date")
        .count()
        .groupBy("Contract")
        .agg(F.max("count").alias("peak"))
    )
    unshared_counts = (
        usage.filter(has_device)
        .groupBy("Mac")
        .agg(count("*").alias("owners"), F.min("Contract").alias("Contract"))
        .filter("owners = 1")
        .groupBy("Contract")
        .agg(count("*").alias("unshared"))
    )
    return (
        contracts.join(daily_peaks, "Contract", "left")
        .join(unshared_counts, "Contract", "left")
        .select(
            "Contract",
            "boxes",
            zeroifnull("peak").alias("peak_daily_boxes"),
            (col("boxes") - zeroifnull("unshared")).alias("shared_boxes"),
            "main_box",
        )
    )


def assign_households(records: DataFrame) -> DataFrame:
    """Assign each contract to a household: its connected component in the shared-device graph.

    Each contract is linked only to the smallest contract ID on the same device, which preserves
    connectivity with one edge per (contract, device) pair.
    """
    pairs = materialize(records.select("Contract", "Mac").distinct())
    contract_devices = pairs.filter(col("Mac").isNotNull())
    edges = with_group_aggregates(
        contract_devices, "Mac", "Contract", anchor=(F.min, "Contract")
    )
    components = connected_components(edges, "Contract", "anchor")

    # Attribute each device to its smallest contract ID so it is counted exactly once per group.
    device_owners = contract_devices.groupBy("Mac").agg(
        F.min("Contract").alias("Contract")
    )
    device_counts = (
        device_owners.unionByName(pairs.select("Contract"), allowMissingColumns=True)
        .groupBy("Contract")
        .agg(count("Mac").alias("boxes"))
    )
    return with_group_aggregates(
        with_component(device_counts, "Contract", components, "group_id"),
        "group_id",
        "Contract",
        group_contracts=(F.sum, lit(1)),
        group_boxes=(F.sum, "boxes"),
    ).select("Contract", "group_id", "group_contracts", "group_boxes")


def build_household_profiles(views: DataFrame, households: DataFrame) -> DataFrame:
    """Build one profile per ``group_id`` from the combined views of its contracts.

    Views are pre-aggregated by day before the join, so the row count per contract is bounded by the
    number of days and content types.
    """
    daily_totals = daily_type_duration(views).join(households, "Contract")
    household_views = daily_totals.withColumn("Contract", col("group_id"))
    return contract_profiles(household_views).withColumnRenamed("Contract", "group_id")
