"""Jobs that serve dashboard requests from file-based or database tables."""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickflow import schemas
from wickflow.functions.times import utc_date
from wickflow.operators import as_of, serving
from wickflow.schemas import (
    DASHBOARD_REQUESTS,
    LIVE_SIGNALS,
    OHLCV,
    SIGNAL_TABLE,
    STRING,
    TIMESTAMP,
)
from wickflow.sources.bar_store import BAR_TABLE_PREFIX, read_history
from wickflow.sources.tables import open_table

_CHART_BARS = schemas.struct(
    symbol=STRING, bar_time=TIMESTAMP, market=STRING, **schemas.double_fields(*OHLCV)
)
_LOOKBACK_GROWTH_FACTOR = 8


def serve_charts(spark: SparkSession, *, requests: str, source: str) -> DataFrame:
    """Return chart data for a table of dashboard requests, using the bars at ``source``."""
    requests_df = open_table(spark, requests).read(DASHBOARD_REQUESTS)
    return as_of.serve_chart_requests(
        requests_df,
        read_history(
            spark, source, last_day=_latest_partition_date(spark, requests_df, source)
        ),
    )


def serve_signals(spark: SparkSession, *, requests: str, source: str) -> DataFrame:
    """Return recent signals for a table of dashboard requests, using the signal table at ``source``."""
    requests_df = open_table(spark, requests).read(DASHBOARD_REQUESTS)
    signals = open_table(spark, source).read(
        LIVE_SIGNALS, last_day=_latest_partition_date(spark, requests_df, source)
    )
    return as_of.serve_signal_requests(requests_df, signals.fillna(0, "bar_id"))


def read_page(
    spark: SparkSession,
    *,
    bars: str,
    signals: str,
    symbol: str,
    bar_limit: int = 60,
    signal_limit: int = 20,
) -> DataFrame:
    """Fetch one symbol's latest bars (oldest first) and latest signals (newest first).

    ``bars`` is a table of current bars, or a bar table if prefixed with ``table:``. Only the recent date partitions
    the page needs are read, and their files are sorted by symbol, so the scan skips most other symbols' rows.
    """
    bar_table = open_table(spark, bars.removeprefix(BAR_TABLE_PREFIX))
    signal_table = open_table(spark, signals)
    matches_symbol = F.col("symbol") == symbol

    def read_chart_bars(first_day: dt.date | None) -> DataFrame:
        if bars.startswith(BAR_TABLE_PREFIX):
            history = read_history(spark, bars, first_day)
        else:
            history = bar_table.read(_CHART_BARS, first_day).withColumn(
                "bar_id", F.lit(0)
            )
        return serving.latest_bars(history.where(matches_symbol), bar_limit)

    def read_recent_signals(first_day: dt.date | None) -> DataFrame:
        return serving.latest_signals(
            signal_table.read(SIGNAL_TABLE, first_day).where(matches_symbol),
            signal_limit,
        )

    bars_df = _read_latest_rows(read_chart_bars, bar_table.days(), bar_limit)
    signals_df = _read_latest_rows(
        read_recent_signals, signal_table.days(), signal_limit
    )
    return bars_df.selectExpr(
        "'bar' AS section", "bar_no AS row_no", "bar_time", *OHLCV
    ).unionByName(
        signals_df.selectExpr(
            "'signal' AS section", "signal_no AS row_no", *serving.SIGNAL_VALUES
        ),
        allowMissingColumns=True,
    )


def _read_latest_rows(
    read_since: Callable[[dt.date | None], DataFrame], days: list[dt.date], limit: int
) -> DataFrame:
    """Read the latest ``limit`` rows, widening the lookback window until it contains enough."""
    lookback_days = 1
    while lookback_days < len(days):
        if (df := read_since(days[-lookback_days])).count() >= limit:
            return df
        lookback_days *= _LOOKBACK_GROWTH_FACTOR
    return read_since(None)


def _latest_partition_date(
    spark: SparkSession, requests: DataFrame, location: str
) -> dt.date | None:
    """Return the latest partition date any request needs, or None if the table is unpartitioned or needs no pruning."""
    if not (days := open_table(spark, location.removeprefix(BAR_TABLE_PREFIX)).days()):
        return None
    max_request_date = F.max(utc_date("requested_at"))
    return requests.agg(
        F.when(
            max_request_date < days[-1], F.greatest(max_request_date, F.lit(days[0]))
        )
    ).first()[0]
