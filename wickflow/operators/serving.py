"""Dashboard serving queries that return the current state of all symbols.

To query one symbol, filter the input first; the predicate is pushed down to the scan.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickflow.operators.bars import current_bars, latest_bars_per_symbol
from wickflow.operators.detectors import BUILT_IN_DETECTORS
from wickflow.operators.relational import top_n_per_group
from wickflow.operators.series import SUM, Series
from wickflow.operators.signals import reach, score, signal_rows
from wickflow.operators.skew import KeyProfile
from wickflow.schemas import BAR_KEY, OHLCV

PREVIEW_ROWS = 20
SIGNAL_VALUES = (
    "bar_time",
    "signal_type",
    "direction",
    "confidence",
    "predicted_price",
    "details",
)


def list_symbols(history: DataFrame) -> DataFrame:
    """Return the distinct stored symbols, numbered in code point order."""
    symbols = history.select("symbol").dropna().distinct()
    profile = KeyProfile.measure(symbols, [], "symbol", row_count=history.count())
    return (
        Series.of(symbols, [], "symbol", profile=profile)
        .running(symbol_no=(SUM, F.lit(1)))
        .frame()
    )


def latest_bars(history: DataFrame, count: int = 60) -> DataFrame:
    """Return the latest ``count`` bars per symbol, numbered oldest first for charting."""
    bar_no = F.row_number().over(Window.partitionBy("symbol").orderBy("bar_time"))
    return latest_bars_per_symbol(history, count).select(
        "symbol", bar_no.alias("bar_no"), "bar_time", *OHLCV
    )


def bars_preview(history: DataFrame, count: int = 60) -> DataFrame:
    """Return the chart's preview table: the oldest ``PREVIEW_ROWS`` rows per symbol from :func:`latest_bars`."""
    return latest_bars(history, count).where(F.col("bar_no") <= PREVIEW_ROWS)


def latest_change(history: DataFrame) -> DataFrame:
    """Return each symbol's latest close and its change from the previous close, as numbers and display text."""
    change = F.col("latest_close") - F.col("previous_close")
    return (
        latest_bars_per_symbol(history, 2)
        .groupBy("symbol")
        .agg(
            F.max("bar_time").alias("bar_time"),
            F.max_by("close", "bar_time").alias("latest_close"),
            F.when(F.count("*") == 2, F.min_by("close", "bar_time")).alias(
                "previous_close"
            ),
        )
        .withColumns(
            {
                "close_change": change,
                "close_text": F.format_string("$%.4f", "latest_close"),
                "change_text": F.when(
                    change.isNotNull(), F.format_string("%+.4f", change)
                ),
            }
        )
    )


def latest_signals(signals: DataFrame, count: int = 20) -> DataFrame:
    """Return the latest ``count`` signals per symbol, breaking ties within a bar by signal type."""
    ranked = top_n_per_group(
        signals, ["symbol"], [F.desc("bar_time"), "signal_type"], count, "signal_no"
    )
    return ranked.select("symbol", "signal_no", *SIGNAL_VALUES)


def score_latest_signals(history: DataFrame, count: int = 20) -> DataFrame:
    """Compute :func:`latest_signals` directly from bars, without a signal table.

    Every bar has a trend signal, so only the latest ``count`` bars and their lookback need scoring.
    """
    bars_needed = count + reach(BUILT_IN_DETECTORS)
    series = Series.short(
        latest_bars_per_symbol(history, bars_needed),
        ["symbol"],
        "bar_time",
        bars_needed,
    )
    return latest_signals(signal_rows(score(series).frame()), count)


def prediction_overlay(history: DataFrame, signals: DataFrame) -> DataFrame:
    """Left-join the current bars to their stored predictions."""
    predictions = signals.where(F.col("signal_type") == "prediction")
    return (
        current_bars(history)
        .select(*BAR_KEY, "market", *OHLCV)
        .join(
            predictions.select(*BAR_KEY, "predicted_price", "direction", "confidence"),
            list(BAR_KEY),
            "left",
        )
    )
