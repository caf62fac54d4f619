"""Logistic regression over named columns: fitted by MLlib, applied as a column expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, exp, lit

from viewlens.models.artefacts import load_json, save_json

# Task order affects the low-order bits of fitted coefficients, so round them for reproducibility.
_DECIMALS = 5


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model with an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, features: Sequence[str], label_column: str
    ) -> LogisticModel:
        """Fit a model predicting the probability that the boolean ``label_column`` is true.

        One all-zero example per class is added as a prior. This keeps the coefficients finite when
        the input is empty or contains only one class.
        """
        observed_df = examples.select(col(label_column).cast("long"), array(*features))
        prior_df = examples.sparkSession.range(0, 2, 1, 1).select(
            "id", lit([0.0] * len(features))
        )
        training_df = observed_df.union(prior_df).toDF("label", "features")
        model = LogisticRegression(regParam=1e-3).fit(
            training_df.withColumn("features", array_to_vector("features"))
        )
        weights = [round(float(weight), _DECIMALS) for weight in model.coefficients]
        return cls(
            round(model.intercept, _DECIMALS), dict(zip(features, weights, strict=True))
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LogisticModel:
        """Load a model written by ``save``."""
        return cls(**load_json(spark, folder, "model"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to ``<folder>/model.json``."""
        save_json(spark, folder, "model", asdict(self))

    def probability(self) -> Column:
        """Return the positive-class probability as an expression over the feature columns."""
        margin = self.intercept + sum(
            col(name) * weight for name, weight in self.weights.items()
        )
        return 1 / (1 + exp(-margin))
