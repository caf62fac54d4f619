"""Association rules between the genres that users search for."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_set,
    explode,
    size,
    sort_array,
)

from viewlens.operators import search
from viewlens.storage.workspace import materialize


def genre_baskets(events: DataFrame, keyword_map: DataFrame) -> DataFrame:
    """Collect each user's submitted ``genres``. Basket size is bounded by the number of genres."""
    submits = search.with_known_genre(
        search.filter_signed_in(search.search_submits(events)), keyword_map
    )
    return submits.groupBy("user_id").agg(collect_set("genre").alias("genres"))


def genre_rules(
    baskets: DataFrame,
    min_users: int = 5,
    min_support: Fraction = Fraction(5, 100),
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine association rules with FP-growth: an antecedent of any size and one consequent genre."""
    baskets = materialize(baskets.select("genres"))
    total_users = baskets.count()
    min_count = max(min_users, math.ceil(min_support * total_users))
    # FP-growth rounds its count threshold up, so subtract 0.5 to absorb floating-point error.
    support = min(1.0, (min_count - 0.5) / max(total_users, 1))
    model = FPGrowth(itemsCol="genres", minSupport=support).fit(baskets)
    itemsets = materialize(
        model.freqItemsets.filter(col("freq") >= min_count).select(
            sort_array("items").alias("genres"), col("freq").alias("users")
        )
    )

    genre_counts = itemsets.filter(size("genres") == 1).select(
        col("genres")[0], "users"
    )
    confidence = col("users") / col("antecedent_users")
    return (
        itemsets.withColumn("consequent", explode("genres"))
        .withColumn("antecedent", array_except("genres", array("consequent")))
        .join(itemsets.toDF("antecedent", "antecedent_users"), "antecedent")
        .filter(confidence >= min_confidence)
        .join(genre_counts.toDF("consequent", "consequent_users"), "consequent")
        .select(
            "antecedent",
            "consequent",
            "users",
            confidence.alias("confidence"),
            (confidence * total_users / col("consequent_users")).alias("lift"),
        )
    )
