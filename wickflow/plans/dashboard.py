"""Queries for the dashboard and watchlists."""

from pyspark.sql import DataFrame, SparkSession

from wickflow.jobs import bar_table, dashboard
from wickflow.operators import as_of, correlation, market, serving, watchlists
from wickflow.plans.signals import backfill_signal_table, build_signal_table
from wickflow.sources.inputs import get_input_path, read_input
from wickflow.workspace import new_scratch_path


def list_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the symbols for the dashboard's symbol picker."""
    return serving.list_symbols(read_input(spark, data_dir, "bar_history"))


def latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 60 bars for each symbol."""
    return serving.latest_bars(read_input(spark, data_dir, "bar_history"))


def bars_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest 20 of each symbol's latest 60 bars, for the table beside its chart."""
    return serving.bars_preview(read_input(spark, data_dir, "bar_history"))


def latest_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest price change for the quote board."""
    return serving.latest_change(read_input(spark, data_dir, "bar_history"))


def latest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 signals for each symbol."""
    return serving.score_latest_signals(read_input(spark, data_dir, "bar_history"))


def prediction_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bar to its predicted price from the signal table."""
    history = read_input(spark, data_dir, "bar_history")
    return serving.prediction_overlay(history, backfill_signal_table(spark, data_dir))


def serve_chart_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart data for each dashboard request."""
    requests_path = get_input_path(data_dir, "dashboard_requests")
    return dashboard.serve_charts(
        spark, requests=requests_path, source=get_input_path(data_dir, "bar_history")
    )


def serve_signal_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recent signals for each dashboard request."""
    requests_path = get_input_path(data_dir, "dashboard_requests")
    return dashboard.serve_signals(
        spark, requests=requests_path, source=build_signal_table(spark, data_dir)
    )


def read_symbol_page(
    spark: SparkSession, data_dir: str, symbol: str = "ZORVUSD"
) -> DataFrame:
    """Read one symbol's latest bars and signals from stored tables that cover all symbols."""
    bars_path = new_scratch_path(spark, "current-bars")
    bar_table.load_current_bars(
        spark, source=get_input_path(data_dir, "bar_history"), target=bars_path
    )
    return dashboard.read_page(
        spark,
        bars=bars_path,
        signals=build_signal_table(spark, data_dir),
        symbol=symbol,
    )


def price_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest close available as of each dashboard request, along with its eventual outcome."""
    requests = read_input(spark, data_dir, "dashboard_requests")
    return as_of.price_as_of(requests, read_input(spark, data_dir, "bar_history"))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers per market and day."""
    return market.daily_top_movers(read_input(spark, data_dir, "bar_history"))


def watchlist_screener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest close, indicators and signals for each watched symbol."""
    return watchlists.screener(
        read_input(spark, data_dir, "watchlists"),
        read_input(spark, data_dir, "bar_history"),
    )


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between symbols that share a watchlist."""
    watchlists_df = read_input(spark, data_dir, "watchlists")
    history = read_input(spark, data_dir, "bar_history")
    return correlation.watchlist_correlations(watchlists_df, history)


def comoving_symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group correlated watchlist symbols so that their alerts can be combined."""
    return correlation.comoving_groups(watchlist_correlations(spark, data_dir))
