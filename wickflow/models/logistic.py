"""Logistic regression, fitted with MLlib and persisted as a plain table of weights."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickflow import schemas
from wickflow.functions.numbers import clamp
from wickflow.sources.tables import open_table
from wickflow.workspace import Scratch

_INTERCEPT = "intercept"
_WEIGHT_SCHEMA = schemas.struct(feature=schemas.STRING, weight=schemas.DOUBLE)
# Keeps every probability strictly between 0 and 1.
_MAX_LOG_ODDS = 20.0


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model with weights keyed by feature column."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, features: Sequence[str], label: str, penalty: float
    ) -> LogisticModel:
        """Fit a boolean ``label`` on finite features, with an L2 penalty on their standardised weights.

        Rows with a null label are ignored. One all-zero example is added per class, so the fit
        stays defined when either class has no examples.
        """
        zero_examples = examples.sparkSession.range(2, numPartitions=1).select(
            F.array_repeat(F.lit(0.0), len(features)), F.col("id").cast("double")
        )
        labelled = examples.where(F.isnotnull(label))
        training_rows = labelled.select(
            F.array(*features).alias("values"),
            F.col(label).cast("double").alias("label"),
        )
        with Scratch() as scratch:
            materialised = scratch.table(training_rows.union(zero_examples), "examples")
            vectors = materialised.select(
                array_to_vector("values").alias("features"), "label"
            )
            model = LogisticRegression(regParam=penalty, maxIter=30, tol=1e-4).fit(
                vectors
            )
        return cls(
            model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> LogisticModel:
        """Load the model most recently saved at ``location``."""
        weights = dict(open_table(spark, location).read(_WEIGHT_SCHEMA).collect())
        return cls(weights.pop(_INTERCEPT), weights)

    def save(self, spark: SparkSession, location: str) -> None:
        """Publish the weights as a table."""
        weights = {_INTERCEPT: self.intercept, **self.weights}
        weight_map = F.map_from_arrays(
            F.lit(list(weights)), F.lit(list(weights.values()))
        )
        weight_rows = spark.range(1, numPartitions=1).select(
            F.explode(weight_map).alias(*_WEIGHT_SCHEMA.names)
        )
        open_table(spark, location).publish(weight_rows)

    def probability(self) -> Column:
        """Return an expression for the positive-class probability. Requires the feature columns."""
        log_odds = sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-clamp(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)))
