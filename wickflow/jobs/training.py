"""Jobs that train models and run batch inference on later bars."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickflow.models import recurrent
from wickflow.models.logistic import LogisticModel
from wickflow.models.surveillance import fraud_examples, risk_examples
from wickflow.schemas import BAR_KEY, BAR_REVIEWS
from wickflow.sources.bar_store import read_history
from wickflow.sources.inputs import create_empty_df
from wickflow.sources.tables import open_table


def train_anomaly_risk(
    spark: SparkSession, *, source: str, model: str, until: dt.datetime
) -> None:
    """Train and save a model that predicts whether the next bar is anomalous, using bars before ``until``."""
    examples, features = risk_examples(
        read_history(spark, source).where(F.col("bar_time") < until)
    )
    LogisticModel.fit(examples, features, "next_is_anomaly", penalty=0.001).save(
        spark, model
    )


def score_anomaly_risk(
    spark: SparkSession, *, source: str, model: str, since: dt.datetime
) -> DataFrame:
    """Return the next-bar anomaly ``risk`` for bars at or after ``since``, with the actual outcome if known."""
    examples, _ = risk_examples(read_history(spark, source))
    risk = LogisticModel.load(spark, model).probability().alias("risk")
    return examples.where(F.col("bar_time") >= since).select(
        *BAR_KEY, "next_is_anomaly", risk
    )


def train_fraud_score(
    spark: SparkSession, *, source: str, reviews: str, model: str, until: dt.datetime
) -> None:
    """Train and save a fraud classifier, using analyst-labeled bars before ``until``."""
    history = read_history(spark, source).where(F.col("bar_time") < until)
    bars, features = fraud_examples(
        history, open_table(spark, reviews).read(BAR_REVIEWS)
    )
    LogisticModel.fit(bars, features, "is_fraud", penalty=0.01).save(spark, model)


def score_fraud(
    spark: SparkSession,
    *,
    source: str,
    model: str,
    since: dt.datetime,
    reviews: str | None = None
) -> DataFrame:
    """Return a ``fraud_score`` from 0 to 1 for bars at or after ``since``, with the review label if available."""
    reviews_df = (
        open_table(spark, reviews).read(BAR_REVIEWS)
        if reviews
        else create_empty_df(spark, BAR_REVIEWS)
    )
    bars, _ = fraud_examples(read_history(spark, source), reviews_df)
    fraud_score = LogisticModel.load(spark, model).probability().alias("fraud_score")
    return bars.where(F.col("bar_time") >= since).select(
        *BAR_KEY, "is_fraud", fraud_score
    )


def train_sequence_model(spark: SparkSession, *, source: str, model: str) -> None:
    """Train the recurrent network on all stored bars, and save its weights."""
    recurrent.save(spark, recurrent.train(read_history(spark, source)), model)


def forecast_sequences(
    spark: SparkSession, *, source: str, model: str, steps: int = 5
) -> DataFrame:
    """Forecast each symbol's next closing prices with a saved recurrent network."""
    return recurrent.forecast(
        read_history(spark, source), recurrent.load(spark, model), steps
    )
