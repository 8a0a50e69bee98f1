"""Queries for technical indicators and bar resampling."""

from pyspark.sql import DataFrame, SparkSession

from wickflow.operators import bars, indicators, resample
from wickflow.plans.scratch import run_to_completion
from wickflow.sources.inputs import get_input_path, read_input
from wickflow.sources.tables import open_table
from wickflow.streaming import scoring, shaping


def session_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock bars within regular trading hours."""
    return bars.session_bars(read_input(spark, data_dir, "bar_history"))


def session_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running volume-weighted average price per symbol and UTC day."""
    return indicators.session_vwap(read_input(spark, data_dir, "bar_history"))


def ema_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponential moving average of closing prices with span 20."""
    return indicators.ema(read_input(spark, data_dir, "bar_history"))


def wilder_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-period relative strength index."""
    return indicators.rsi(read_input(spark, data_dir, "bar_history"))


def ema_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crossovers between the EMAs with spans 12 and 26."""
    return indicators.ema_crossovers(read_input(spark, data_dir, "bar_history"))


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample bars to five-minute, hourly and daily candles."""
    return resample.resample(read_input(spark, data_dir, "bar_history"))


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars at regular one-minute intervals, filling gaps of up to five minutes."""
    return resample.fill_short_gaps(read_input(spark, data_dir, "bar_history"))


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars that arrived in order, with indicators computed by the streaming job."""
    target = run_to_completion(
        spark, scoring.add_indicators, get_input_path(data_dir, "bar_history")
    )
    return open_table(spark, target).read(scoring.INDICATORS)


def stream_resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the bar stream to five-minute candles, including those still open."""
    target = run_to_completion(
        spark, shaping.build_candles, get_input_path(data_dir, "bar_history")
    )
    return open_table(spark, target).read(shaping.CANDLES)
