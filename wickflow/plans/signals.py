"""Queries that score bars and evaluate or summarize the resulting signals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickflow.functions.times import MINUTE
from wickflow.jobs import signal_table
from wickflow.operators import evaluation, market, signals
from wickflow.operators.backtest import backtest
from wickflow.operators.detectors import (
    BUILT_IN_DETECTORS,
    Detector,
    TrailingWindow,
    TrendDetector,
    DetectorResult,
)
from wickflow.operators.resample import candle_series
from wickflow.plans.scratch import run_to_completion
from wickflow.schemas import LIVE_SIGNALS, SIGNAL_KEY, SIGNAL_TABLE
from wickflow.sources import export
from wickflow.sources.inputs import get_input_path, read_input
from wickflow.sources.tables import open_table
from wickflow.streaming import scoring
from wickflow.workspace import new_scratch_path


class BreakoutDetector(Detector):
    """Example custom detector that measures how far the close is outside the recent trading range."""

    signal_type = "breakout"
    window_size = 20
    min_history = 10

    def judge(self, history: TrailingWindow) -> DetectorResult:
        above_high = F.col("close") - history.aggregate(F.max("high"))
        below_low = history.aggregate(F.min("low")) - F.col("close")
        return DetectorResult(
            direction=F.when(above_high > 0, "BREAK_UP")
            .when(below_low > 0, "BREAK_DOWN")
            .otherwise("INSIDE"),
            confidence=F.when(above_high > 0, above_high)
            .when(below_low > 0, below_low)
            .otherwise(0.0),
        )


def trend_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the trend at each bar."""
    return signals.trend_signals(read_input(spark, data_dir, "bar_history"))


def anomaly_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each bar's volume and range against its trailing baseline."""
    return signals.anomaly_signals(read_input(spark, data_dir, "bar_history"))


def anomalous_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomalous bars and the reason each was flagged."""
    return anomaly_signals(spark, data_dir).where(F.col("direction") == "ANOMALY")


def prediction_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each close with a linear fit of the preceding closes."""
    return signals.prediction_signals(read_input(spark, data_dir, "bar_history"))


def custom_detector_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the built-in trend detector and a custom breakout detector."""
    detectors = [TrendDetector(), BreakoutDetector()]
    return signals.all_signals(
        read_input(spark, data_dir, "bar_history"), detectors
    ).drop("predicted_price", "details")


def resampled_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three built-in detectors on five-minute candles."""
    candles = candle_series(
        read_input(spark, data_dir, "bar_history"),
        5 * MINUTE,
        before=signals.reach(BUILT_IN_DETECTORS),
    )
    return signals.signal_rows(
        signals.score(candles).frame(), carry=["symbol", "bucket_start"]
    ).drop("details")


def build_signal_table(spark: SparkSession, data_dir: str) -> str:
    """Score the stored bars into a new signal table and return its path."""
    target = new_scratch_path(spark, "signals")
    signal_table.backfill_signals(
        spark, source=get_input_path(data_dir, "bar_history"), target=target
    )
    return target


def backfill_signal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full signal table in event-time order and return it."""
    return open_table(spark, build_signal_table(spark, data_dir)).read(SIGNAL_TABLE)


def repair_signal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signals that are added or change direction when the backfill is merged."""
    changes = signal_table.repair_signals(
        spark,
        source=get_input_path(data_dir, "bar_history"),
        backfill=get_input_path(data_dir, "backfill_bars"),
        target=build_signal_table(spark, data_dir),
    )
    direction_changes = changes.where(
        ~F.col("direction").eqNullSafe(F.col("old_direction"))
    )
    return direction_changes.select(
        *SIGNAL_KEY,
        "old_direction",
        F.col("direction").alias("new_direction"),
        "confidence",
        "predicted_price"
    )


def export_daily_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all signals as JSON and summarize each output partition."""
    target = new_scratch_path(spark, "export")
    export.write_export(
        signals.all_signals(read_input(spark, data_dir, "bar_history")), target
    )
    return export.summarize_export(export.read_export(spark, target))


def score_signal_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signal table written by the streaming job, which scores bars in arrival order."""
    target = run_to_completion(
        spark, scoring.score_signals, get_input_path(data_dir, "bar_history")
    )
    return open_table(spark, target).read(LIVE_SIGNALS)


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming anomaly alerts, with late and duplicate bars excluded from the baseline."""
    target = run_to_completion(
        spark, scoring.alert_on_anomalies, get_input_path(data_dir, "bar_history")
    )
    return open_table(spark, target).read(scoring.ALERTS)


def stream_next_close_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's linear forecast of the next close as of the end of the stream."""
    target = run_to_completion(
        spark, scoring.forecast_next_close, get_input_path(data_dir, "bar_history")
    )
    return open_table(spark, target).read(scoring.FORECASTS)


def signal_order_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift between live signals and signals recomputed in event-time order."""
    return evaluation.signal_order_drift(read_input(spark, data_dir, "bar_history"))


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear predictor's error metrics and hit rate per symbol."""
    return evaluation.prediction_accuracy(read_input(spark, data_dir, "bar_history"))


def prediction_window_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lookback window that minimizes the linear predictor's error for each symbol."""
    return evaluation.prediction_window_search(
        read_input(spark, data_dir, "bar_history")
    )


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward returns 1, 5 and 20 bars after each kind of signal."""
    return evaluation.signal_forward_returns(read_input(spark, data_dir, "bar_history"))


def backtest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the trend and prediction signals, reporting trades, return and maximum drawdown per symbol."""
    return backtest(read_input(spark, data_dir, "bar_history"))


def anomaly_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the alerts that each of 27 anomaly detector configurations would have raised."""
    return evaluation.anomaly_threshold_sweep(
        read_input(spark, data_dir, "bar_history")
    )


def approx_anomaly_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 99th-percentile anomaly thresholds per symbol."""
    return evaluation.anomaly_thresholds(read_input(spark, data_dir, "bar_history"))


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run of anomalous bars."""
    return market.anomaly_episodes(read_input(spark, data_dir, "bar_history"))


def top_daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten strongest anomalies per market and day."""
    return market.top_daily_anomalies(read_input(spark, data_dir, "bar_history"))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rising, falling and anomalous symbols per minute."""
    return market.market_breadth(read_input(spark, data_dir, "bar_history"))
