"""Predict a user's top search genre in the next period from their earlier searches.

Every genre that a user has searched for is a candidate. A single logistic regression model, shared
by all genres, scores the candidates, and the highest-scoring one is the prediction.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, col, count, datediff, desc, lit

from viewlens.models.logistic import LogisticModel
from viewlens.operators import search
from viewlens.operators.ranking import first_per_group
from viewlens.periods import Period

FEATURES = ("recent_share", "overall_share", "was_top")
HALF_LIFE_DAYS = 7


def is_held_out() -> Column:
    """Return a predicate matching the 20% of users held out of training for evaluation."""
    return col("user_id").endswith("0") | col("user_id").endswith("5")


def _genre_shares(
    events: DataFrame, keyword_map: DataFrame, target_period: Period
) -> DataFrame:
    """Compute each user's genre shares over prior searches, even abandoned or unnormalized ones."""
    history = search.filter_signed_in(events).filter(
        col("folder_date") < target_period.first
    )
    age_days = datediff(lit(target_period.first), "folder_date")
    # Integer weights keep the sum deterministic regardless of aggregation order.
    recency_weight = ceil(2**20 * 0.5 ** (age_days / HALF_LIFE_DAYS))
    user_window = Window.partitionBy("user_id")
    return (
        search.with_known_genre(
            search.normalize_keywords(history), search.normalize_keywords(keyword_map)
        )
        .groupBy("user_id", "genre")
        .agg(F.sum(recency_weight).alias("recent"), count("*").alias("overall"))
        .select(
            "user_id",
            "genre",
            (col("recent") / F.sum("recent").over(user_window)).alias("recent_share"),
            (col("overall") / F.sum("overall").over(user_window)).alias(
                "overall_share"
            ),
        )
    )


def candidates(
    events: DataFrame, keyword_map: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Return one row per candidate ``genre`` for each user with a top genre in both periods."""
    genre_cols = [f"category_{suffix}" for suffix in search.column_suffixes(periods)]
    actual_genres = search.user_trends(events, keyword_map, periods).select(
        "user_id", *genre_cols
    )
    return (
        actual_genres.toDF("user_id", "genre_before", "genre_after")
        .dropna()
        .join(_genre_shares(events, keyword_map, periods[1]), "user_id")
        .withColumn("was_top", (col("genre") == col("genre_before")).cast("double"))
        .withColumn("becomes_top", col("genre") == col("genre_after"))
    )


def train(candidates_df: DataFrame) -> LogisticModel:
    """Fit a model of which candidate becomes the top genre, excluding held-out users."""
    return LogisticModel.fit(
        candidates_df.filter(~is_held_out()), FEATURES, "becomes_top"
    )


def predict(model: LogisticModel, candidates_df: DataFrame) -> DataFrame:
    """Return each user's most likely candidate along with their actual genres."""
    scored = candidates_df.withColumn("chance", model.probability())
    best = first_per_group(
        scored, ["user_id"], [desc("chance"), desc("recent_share"), "genre"]
    )
    predicted = col("genre").alias("predicted_genre")
    return best.select("user_id", "genre_before", "genre_after", predicted)


def quality(predictions: DataFrame) -> dict:
    """Return the accuracy of the model and of a baseline that repeats the previous genre."""

    def accuracy(prediction_col: str) -> Column:
        return avg((col(prediction_col) == col("genre_after")).cast("int"))

    metrics = predictions.agg(
        count("*").alias("users"),
        accuracy("predicted_genre").alias("accuracy"),
        accuracy("genre_before").alias("repeat_accuracy"),
    )
    return metrics.collect()[0].asDict()
