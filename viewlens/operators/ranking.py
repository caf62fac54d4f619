"""Ranking, running total and lag operators that avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from viewlens.operators.joins import join_null_safe
from viewlens.operators.partitions import get_shuffle_partitions
from viewlens.storage.workspace import materialize


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in the column ``rank``.

    Spark also applies limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000) before
    the shuffle, so each task shuffles at most ``limit`` rows of even the largest group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", row_number).filter(col("rank") <= limit)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group. Each task shuffles only its own first row per group."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def leader(weight_col: str, *columns: str, among: Column | None = None) -> Column:
    """Aggregate to a struct of ``columns`` from the row with the highest ``weight_col`` (argmax).

    Ties are broken by ``columns`` in ascending order. ``among`` filters the candidate rows; the
    result is null if none match.
    """
    sort_key = struct((-col(weight_col)).alias("_lightness"), *columns)
    return F.min(sort_key if among is None else when(among, sort_key))


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Split rows into range partitions of similar size, adding the partition id as ``_block``.

    The result is materialized because the range boundaries are sampled and would change if they
    were recomputed.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_block", spark_partition_id())
    )


def with_predecessor(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add the preceding row as the struct ``previous``. ``order_by`` must have no ties.

    Each range partition is sorted in its own task with a copy of the previous partition's last row.
    """
    partitioned = _range_partition(df, order_by)
    last_rows = first_per_group(
        partitioned, ["_block"], [desc(name) for name in order_by]
    )
    boundary_rows = last_rows.withColumn(
        "_block", lead("_block").over(Window.orderBy("_block"))
    )
    partition_window = Window.partitionBy("_block").orderBy(*order_by)
    return (
        partitioned.withColumn("_is_copy", lit(False))
        .union(
            boundary_rows.dropna(subset=["_block"]).withColumn("_is_copy", lit(True))
        )
        .repartitionById(get_shuffle_partitions(df.sparkSession), "_block")
        .withColumn("previous", lag(struct(*df.columns)).over(partition_window))
        .filter("NOT _is_copy")
        .select(*df.columns, "previous")
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    **measures: Column,
) -> DataFrame:
    """Add each measure's inclusive running total, and its group total as ``<name>_total``.

    A running total of ``lit(1)`` is a rank. ``order_by`` must have no ties within a group.

    Each range partition is summed in its own task, then offset by the subtotals of the preceding
    partitions. Only those subtotals, one row per partition, are combined in a single task.
    """
    partitioned = _range_partition(df, [*group_cols, *order_by])
    partition_keys = [*group_cols, "_block"]

    subtotals = partitioned.groupBy(*partition_keys).agg(
        *[F.sum(m).alias(name) for name, m in measures.items()]
    )
    group_window = Window.partitionBy(*group_cols).orderBy("_block")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = subtotals.select(
        *partition_keys,
        *[
            zeroifnull(F.sum(name).over(preceding_window)).alias(name)
            for name in measures
        ],
        *[F.sum(name).over(full_window).alias(f"{name}_total") for name in measures],
    )

    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: col(name) + F.sum(m).over(running_window) for name, m in measures.items()
    }
    return (
        join_null_safe(partitioned, offsets, partition_keys)
        .withColumns(running_totals)
        .drop("_block")
    )
