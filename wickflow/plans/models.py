"""Queries that fit a model to the stored bars."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wickflow.jobs import signal_table, training
from wickflow.models import (
    candle_shapes,
    pooled_returns,
    scaling,
    seasonal,
    volume_smoothing,
)
from wickflow.plans.signals import build_signal_table
from wickflow.schemas import SIGNAL_TABLE
from wickflow.sources.inputs import get_input_path, read_input
from wickflow.sources.tables import open_table
from wickflow.workspace import new_scratch_path

# Bars at or after this timestamp are held out from training.
TEST_FROM = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
# Spark config key for the ``text_model`` argument of ``jobs.signal_table.add_sentiment``.
TEXT_MODEL_SETTING = "spark.wickflow.textModel"


def normalised_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's features, normalised to its symbol's range."""
    return scaling.normalised_features(read_input(spark, data_dir, "bar_history"))


def fit_volume_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best exponential smoothing factor for each symbol's volume."""
    return volume_smoothing.fit_volume_smoothing(
        read_input(spark, data_dir, "bar_history")
    )


def cluster_candle_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster candles into eight representative shapes."""
    return candle_shapes.cluster_shapes(read_input(spark, data_dir, "bar_history"))


def pooled_return_model(
    spark: SparkSession, data_dir: str, test_from: dt.datetime = TEST_FROM
) -> DataFrame:
    """Fit a linear model of next-bar returns per market and report its held-out error."""
    return pooled_returns.pooled_return_model(
        read_input(spark, data_dir, "bar_history"), test_from
    )


def anomaly_risk_model(
    spark: SparkSession, data_dir: str, test_from: dt.datetime = TEST_FROM
) -> DataFrame:
    """Train a model of next-bar anomaly probability and score each held-out bar that has a next bar."""
    source = get_input_path(data_dir, "bar_history")
    model_path = new_scratch_path(spark, "anomaly-risk-model")
    training.train_anomaly_risk(spark, source=source, model=model_path, until=test_from)
    scored = training.score_anomaly_risk(
        spark, source=source, model=model_path, since=test_from
    )
    return scored.dropna(subset="next_is_anomaly")


def fraud_score_model(
    spark: SparkSession, data_dir: str, test_from: dt.datetime = TEST_FROM
) -> DataFrame:
    """Train a fraud model on analyst labels and score each held-out bar."""
    source = get_input_path(data_dir, "bar_history")
    reviews_path = get_input_path(data_dir, "bar_reviews")
    model_path = new_scratch_path(spark, "fraud-model")
    training.train_fraud_score(
        spark, source=source, reviews=reviews_path, model=model_path, until=test_from
    )
    return training.score_fraud(
        spark, source=source, reviews=reviews_path, model=model_path, since=test_from
    )


def seasonal_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each symbol's closes for the next 24 hours using a trend plus daily seasonality."""
    return seasonal.seasonal_forecast(read_input(spark, data_dir, "bar_history"))


def sequence_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each symbol's next five closes using a recurrent network trained on all bars."""
    paths = dict(
        source=get_input_path(data_dir, "bar_history"),
        model=new_scratch_path(spark, "sequence-model"),
    )
    training.train_sequence_model(spark, **paths)
    return training.forecast_sequences(spark, **paths)


def sentiment_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add sentiment signals to a populated signal table and return them.

    Uses the text model configured on the Spark session, falling back to an n-gram model.
    """
    source = get_input_path(data_dir, "bar_history")
    target = build_signal_table(spark, data_dir)
    signal_table.add_sentiment(
        spark,
        source=source,
        target=target,
        text_model=spark.conf.get(TEXT_MODEL_SETTING, None),
    )
    return (
        open_table(spark, target).read(SIGNAL_TABLE).where("signal_type = 'sentiment'")
    )
