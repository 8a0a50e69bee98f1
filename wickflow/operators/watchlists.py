"""Watchlist operators: symbol subscriptions, joins and the screener."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickflow.operators.bars import bar_series
from wickflow.operators.detectors import BUILT_IN_DETECTORS
from wickflow.operators.indicators import RSI_PERIOD, with_indicators
from wickflow.operators.relational import last_n_per_group
from wickflow.operators.series import Series
from wickflow.operators.signals import reach, score
from wickflow.operators.skew import KeyProfile, prune_by_keys, salted_join
from wickflow.schemas import BAR_KEY, OHLCV


def _entries(watchlists: DataFrame) -> DataFrame:
    """Drop null symbols and uppercase the rest. Whitespace is not trimmed, so padded symbols stay distinct."""
    return watchlists.where(F.isnotnull("symbol")).withColumn(
        "symbol", F.upper("symbol")
    )


def _drop_empty_symbols(watchlists: DataFrame) -> DataFrame:
    return watchlists.where(F.col("symbol") != "")


def subscribed_symbols(watchlists: DataFrame) -> DataFrame:
    """Return the distinct non-empty symbols across all watchlists. Only a ``symbol`` column is required."""
    return _entries(_drop_empty_symbols(watchlists)).select("symbol").distinct()


def prune_to_watched_symbols(history: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Prefilter the history to watched symbols. This is a best-effort optimisation and may be skipped."""
    return prune_by_keys(history, _entries(watchlists).select("symbol"))


def join_to_watchlists(
    watchlists: DataFrame, symbol_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join per-symbol rows to every watchlist containing the symbol. Salted because popular symbols cause skew."""
    entries = _entries(watchlists).select("watchlist_id", "symbol")
    profile = KeyProfile.measure(entries, ["symbol"], row_count=watchlists.count())
    return salted_join(
        entries.distinct(),
        symbol_df,
        ["symbol"],
        how,
        spread_by=["watchlist_id"],
        profile=profile,
    )


def screener(watchlists: DataFrame, history: DataFrame) -> DataFrame:
    """Return each watched symbol's latest bar with its indicators and signals, or nulls if it has no bars."""
    series = bar_series(
        prune_to_watched_symbols(history, watchlists), before=RSI_PERIOD + 1
    ).keep_columns(*OHLCV)
    # Indicators need the full history, but the latest bar's signals only need its lookback window.
    num_bars = reach(BUILT_IN_DETECTORS) + 1
    recent = last_n_per_group(
        with_indicators(series).frame(), ["symbol"], "bar_time", count=num_bars
    )
    scored = score(Series.short(recent, ["symbol"], "bar_time", num_bars)).frame()
    directions = (
        F.col(d.signal_type)["direction"].alias(f"{d.signal_type}_direction")
        for d in BUILT_IN_DETECTORS
    )
    latest = last_n_per_group(scored, ["symbol"], "bar_time").select(
        *BAR_KEY, "close", "ema", "rsi", "session_vwap", *directions
    )
    return join_to_watchlists(_drop_empty_symbols(watchlists), latest, "left").select(
        "watchlist_id", *latest.columns
    )
