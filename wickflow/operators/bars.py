"""Bar storage operators that deduplicate an append-only history to one current bar per symbol and time.

A *history* follows the ``schemas.BAR_HISTORY`` schema. Retried writes create duplicate rows, while
resends and corrections add versions with a higher ``bar_id``. The *current* bar for a symbol and
time is the usable version with the highest ``bar_id``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickflow.functions.numbers import all_finite, any_of
from wickflow.functions.times import EXCHANGE_ZONE, in_trading_session
from wickflow.operators.relational import last_n_per_group
from wickflow.operators.series import Series
from wickflow.operators.skew import KeyProfile
from wickflow.schemas import BAR_HISTORY, BAR_KEY, BAR_NUMBERS, OHLCV, LINEAGE_FIELDS

BAR_VALUES = (*BAR_NUMBERS, "trades", "vwap", "bar_interval")


def is_usable() -> Column:
    """Return whether a row can be scored: symbol, time and market are non-null and OHLCV values are finite."""
    return (
        F.isnotnull("symbol")
        & F.isnotnull("bar_time")
        & F.isnotnull("market")
        & all_finite(*OHLCV)
    )


def filter_usable(history: DataFrame) -> DataFrame:
    """Return the rows that can be scored."""
    return history.where(is_usable())


def filter_unusable(history: DataFrame) -> DataFrame:
    """Return the rows that cannot be scored, with a ``reject_reason`` column."""
    reason = (
        F.when(any_of(F.isnull(name) for name in ("symbol", *OHLCV)), "missing_field")
        .when(~all_finite(*OHLCV), "not_finite")
        .when(F.isnull("bar_time"), "bad_time")
        .otherwise("no_market")
    )
    return history.where(~is_usable().eqNullSafe(True)).withColumn(
        "reject_reason", reason
    )


def current_bars(history: DataFrame) -> DataFrame:
    """Return the current bars, evenly partitioned by symbol and time. For time ordering, see :func:`bar_series`."""
    return last_n_per_group(filter_usable(history), BAR_KEY, "bar_id")


def symbol_profile(history: DataFrame, order_col: str = "bar_time") -> KeyProfile:
    """Profile the distribution of usable rows by symbol. Counting the unfiltered table reads only file footers."""
    return KeyProfile.measure(
        filter_usable(history), ["symbol"], order_col, row_count=history.count()
    )


def bar_series(history: DataFrame, *, before: int = 0, after: int = 0) -> Series:
    """Return each symbol's current bars in time order."""
    profile = symbol_profile(history)
    return Series.of(
        filter_usable(history),
        ["symbol"],
        "bar_time",
        before=before,
        after=after,
        version=["bar_id"],
        profile=profile,
    )


def arrival_series(history: DataFrame, *, before: int = 0) -> Series:
    """Return all distinct usable versions of each symbol's bars in arrival order."""
    profile = symbol_profile(history, "bar_id")
    return Series.of(
        filter_usable(history),
        ["symbol"],
        "bar_id",
        before=before,
        version=["bar_time"],
        profile=profile,
    )


def latest_bars_per_symbol(
    history: DataFrame,
    count: int,
    order_col: str = "bar_time",
    key_cols: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Return the last ``count`` current bars per symbol, ordered by ``order_col``.

    Ranking before deduplicating minimizes the shuffle. Ranking retains every duplicate of a bar,
    however, so a heavily duplicated history is deduplicated first.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return last_n_per_group(df, [*key_cols, order_col], "bar_id")

    if KeyProfile.measure(
        filter_usable(history), key_cols, order_col, row_count=history.count()
    ).piled_up:
        return last_n_per_group(
            deduplicate(filter_usable(history)), key_cols, order_col, count=count
        )
    recency_rank = F.dense_rank().over(
        Window.partitionBy(*key_cols).orderBy(F.desc(order_col))
    )
    return deduplicate(
        filter_usable(history)
        .withColumn("age", recency_rank)
        .where(F.col("age") <= count)
        .drop("age")
    )


def as_history(bars: DataFrame) -> DataFrame:
    """Map bar table or clean topic rows to the history schema plus lineage columns, versioned by message id."""
    renamed = bars.withColumnsRenamed(
        {"message_id": "bar_id", "broker_time": "received_at"}
    )
    return renamed.select(*BAR_HISTORY.names, *LINEAGE_FIELDS)


def compact(history: DataFrame) -> DataFrame:
    """Return the current bars with their stored row count, version count and whether OHLCV values were revised."""
    # Duplicates match on every column, so grouping by all columns pre-aggregates them before the shuffle.
    versions = (
        filter_usable(history)
        .groupBy(*BAR_KEY, "market", "bar_id", *BAR_VALUES)
        .count()
    )
    return (
        versions.groupBy(*BAR_KEY)
        .agg(
            F.max_by(F.struct("market", "bar_id", *BAR_VALUES), "bar_id").alias(
                "current"
            ),
            F.sum("count").alias("stored_rows"),
            F.count("*").alias("version_count"),
            any_of(F.min(name) != F.max(name) for name in OHLCV).alias("revised"),
        )
        .select(*BAR_KEY, "current.*", "stored_rows", "version_count", "revised")
    )


def session_bars(history: DataFrame, timezone: str = EXCHANGE_ZONE) -> DataFrame:
    """Return stock bars within regular trading hours in either fixed UTC-4 or ``timezone``."""
    session_flags = {
        "in_fixed_session": in_trading_session("bar_time"),
        "in_local_session": in_trading_session("bar_time", timezone),
    }
    # A correction may change a bar's market, so filter on market only after deduplication.
    bars = current_bars(history.where(any_of(session_flags.values()))).where(
        F.col("market") == "stock"
    )
    return bars.select(*BAR_KEY, *OHLCV).withColumns(session_flags)
