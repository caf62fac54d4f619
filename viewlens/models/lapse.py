"""Predict which contracts will have no viewing activity in the week after a cutoff date."""

from datetime import date, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    avg,
    col,
    count,
    datediff,
    exists,
    lit,
    log,
    log1p,
    size,
    transform,
)

from viewlens.models.logistic import LogisticModel

HORIZON_DAYS = 7
FEATURES = ("silence", "recent_visits", "steady_visits", "visit_rate", "missed_visits")


def _decayed_visits(half_life_days: float) -> Column:
    return aggregate(
        "ages", lit(0.0), lambda acc, age: acc + 0.5 ** (age / half_life_days)
    )


def build_examples(active_days: DataFrame, cutoff: date) -> DataFrame:
    """Build features as of ``cutoff`` and the ``lapsed`` label for each contract seen by then."""
    all_ages = transform("days", lambda day: datediff(lit(cutoff), day))
    known_contracts = active_days.select(
        "Contract",
        (~exists(all_ages, lambda age: age.between(-HORIZON_DAYS, -1))).alias("lapsed"),
        F.filter(all_ages, lambda age: age >= 0).alias("ages"),
    ).filter(size("ages") > 0)

    visits = size("ages")
    inactive_days = array_min("ages")
    tenure = array_max("ages")
    rate_while_active = visits / (tenure - inactive_days + HORIZON_DAYS)
    return known_contracts.select(
        "Contract",
        "lapsed",
        log1p(inactive_days).alias("silence"),
        _decayed_visits(3).alias("recent_visits"),
        _decayed_visits(14).alias("steady_visits"),
        log(visits / (tenure + HORIZON_DAYS)).alias("visit_rate"),
        log1p(inactive_days * rate_while_active).alias("missed_visits"),
    )


def train(active_days: DataFrame, cutoff: date) -> LogisticModel:
    """Train on the last week whose outcome is known by ``cutoff``. No later data is used."""
    training_df = build_examples(active_days, cutoff - timedelta(days=HORIZON_DAYS))
    return LogisticModel.fit(training_df, FEATURES, "lapsed")


def predict(model: LogisticModel, active_days: DataFrame, cutoff: date) -> DataFrame:
    """Return each contract's probability of lapsing after ``cutoff``, and the actual outcome."""
    probability = model.probability().alias("lapse_probability")
    return build_examples(active_days, cutoff).select("Contract", "lapsed", probability)


def quality(predictions: DataFrame) -> dict:
    """Evaluate ranking (ROC AUC) and calibration (mean probability vs. actual lapse rate)."""
    scored_df = predictions.withColumn("label", col("lapsed").cast("double"))
    metrics = scored_df.agg(
        count("*").alias("contracts"),
        avg("label").alias("share_lapsed"),
        avg("lapse_probability").alias("mean_probability"),
    ).collect()[0]
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="lapse_probability")
    has_both_classes = metrics.contracts > 0 and 0 < metrics.share_lapsed < 1
    return metrics.asDict() | {
        "roc_area": evaluator.evaluate(scored_df) if has_both_classes else None
    }
