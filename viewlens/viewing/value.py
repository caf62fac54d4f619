"""Contract value metrics: top-N rankings, RFM scores and viewing concentration."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_set,
    count,
    desc,
    expr,
    lit,
    size,
    try_divide,
    unix_date,
    when,
)

from viewlens.operators.joins import with_grand_totals
from viewlens.operators.ranking import top_per_group, with_running_totals
from viewlens.operators.viewing import seconds_watched
from viewlens.storage.workspace import materialize

MAX_SCORE = 5


def _sum_seconds_by_type_and_contract(views: DataFrame) -> DataFrame:
    return views.groupBy("Type", "Contract").agg(seconds_watched().alias("seconds"))


def get_top_contracts(views: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top contracts by viewing time per type, with their share of the type's total."""
    contract_totals = _sum_seconds_by_type_and_contract(views)
    type_totals = contract_totals.groupBy("Type").agg(
        F.sum("seconds").alias("type_seconds")
    )
    share = try_divide("seconds", "type_seconds")
    return (
        top_per_group(contract_totals, ["Type"], [desc("seconds"), "Contract"], limit)
        .join(type_totals, "Type")
        .select("Type", "rank", "Contract", "seconds", share.alias("type_share"))
    )


def compute_rfm_scores(views: DataFrame) -> DataFrame:
    """Assign each contract quintile scores from 1 to 5 for recency, frequency and viewing time.

    Only the distinct values of each measure are ranked. The lower bound of each score (at most 15
    values in total) is collected to the driver, so contracts can be scored without a join.
    """
    metrics = materialize(
        views.groupBy("Contract").agg(
            unix_date(F.max("Date")).alias("last_day"),
            size(collect_set("Date")).alias("active_days"),
            seconds_watched().alias("seconds"),
        )
    )
    score_names = {"last_day": "recency", "active_days": "frequency", "seconds": "time"}
    grouped_values = metrics.unpivot([], list(score_names), "measure", "value").groupBy(
        "measure", "value"
    )
    ranked = with_running_totals(
        grouped_values.count(), ["measure"], ["value"], reached=col("count")
    )
    quintile_index = expr(f"{MAX_SCORE} * (reached - count) DIV reached_total")
    cutoffs = (
        ranked.groupBy("measure", (quintile_index + 1).alias("score"))
        .agg(F.min("value").alias("lowest"))
        .collect()
    )

    def score_measure(measure: str) -> Column:
        measure_cutoffs = [cutoff for cutoff in cutoffs if cutoff.measure == measure]
        candidate_scores = [
            when(col(measure) >= cutoff.lowest, cutoff.score)
            for cutoff in measure_cutoffs
        ]
        return array_max(array(lit(1), *candidate_scores))

    return with_grand_totals(metrics, today=F.max("last_day")).select(
        "Contract",
        (col("today") - col("last_day")).alias("recency_days"),
        "active_days",
        "seconds",
        *[
            score_measure(measure).alias(f"{name}_score")
            for measure, name in score_names.items()
        ],
    )


def compute_decile_concentration(views: DataFrame) -> DataFrame:
    """Aggregate each type's viewing time by contract decile, heaviest viewers first."""
    contract_totals = _sum_seconds_by_type_and_contract(views).filter("seconds > 0")
    order = [desc("seconds"), "Contract"]
    decile = expr("CAST(1 + 10 * (place - 1) DIV place_total AS INT)")
    deciles = (
        with_running_totals(contract_totals, ["Type"], order, place=lit(1))
        .groupBy("Type", decile.alias("decile"))
        .agg(
            count("*").alias("contracts"),
            F.sum("seconds").alias("seconds"),
            F.min("seconds").alias("min_seconds"),
        )
    )
    type_window = Window.partitionBy("Type")
    cumulative_seconds = F.sum("seconds").over(type_window.orderBy("decile"))
    return deciles.withColumn(
        "cumulative_share", cumulative_seconds / F.sum("seconds").over(type_window)
    )
