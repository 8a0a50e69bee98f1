"""Bar resampling: candle aggregation, gap detection and forward-filling to a one-minute grid."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickflow.functions.candles import candle_aggregates
from wickflow.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    elapsed,
    floor_divide,
    floor_time,
    shift_time,
    utc_date,
)
from wickflow.operators.bars import bar_series
from wickflow.operators.series import Series

CANDLE_WIDTHS = {"5m": 5 * MINUTE, "1h": HOUR, "1d": DAY}


def to_candles(bars: DataFrame, width: int) -> DataFrame:
    """Aggregate bars, unique by symbol and time, into candles of ``width`` per symbol and market."""
    bucket = floor_time("bar_time", width).alias("bucket_start")
    return bars.groupBy("symbol", "market", bucket).agg(*candle_aggregates())


def resample(
    history: DataFrame, widths: Mapping[str, int] = CANDLE_WIDTHS
) -> DataFrame:
    """Build candles of several widths in one pass over the current bars, labelled by ``bucket_size``."""
    buckets = (
        F.struct(
            F.lit(label).alias("bucket_size"),
            floor_time("bar_time", width).alias("bucket_start"),
        )
        for label, width in widths.items()
    )
    bucketed = bar_series(history).frame().select("*", F.inline(F.array(*buckets)))
    return bucketed.groupBy("bucket_size", "symbol", "market", "bucket_start").agg(
        *candle_aggregates()
    )


def candle_series(
    history: DataFrame, width: int, *, before: int = 0, after: int = 0
) -> Series:
    """Build a series of candles of ``width`` per symbol, across markets, ordered by ``bucket_start``."""
    bars = bar_series(history)
    bucket = floor_time("bar_time", width).alias("bucket_start")
    candles = bars.frame().groupBy("symbol", bucket).agg(*candle_aggregates())
    profile = bars.profile.floored(width)
    return Series.of(
        candles, ["symbol"], "bucket_start", before=before, after=after, profile=profile
    )


def find_bar_gaps(history: DataFrame) -> DataFrame:
    """Find gaps between consecutive bars of each symbol, excluding overnight gaps for stocks."""
    series = bar_series(history, after=1)
    pairs = series.with_columns(first_after=series.lead("bar_time")).frame()
    expected_interval = F.when(F.col("bar_interval") == "1s", SECOND).otherwise(MINUTE)
    actual_interval = elapsed("bar_time", "first_after")
    is_overnight = (F.col("market") == "stock") & (
        utc_date("bar_time") != utc_date("first_after")
    )
    return pairs.where((actual_interval > expected_interval) & ~is_overnight).select(
        "symbol",
        F.col("bar_time").alias("last_before"),
        "first_after",
        "market",
        floor_divide(actual_interval - 1, expected_interval).alias("missing_bars"),
    )


def fill_short_gaps(history: DataFrame, max_minutes: int = 5) -> DataFrame:
    """Resample to one row per symbol and minute, forward-filling the close over gaps of up to ``max_minutes``."""
    series = candle_series(history, MINUTE, after=1)
    gap_minutes = (
        floor_divide(elapsed("bucket_start", series.lead("bucket_start")), MINUTE) - 1
    )
    candles = series.with_columns(empty=gap_minutes).frame()
    offsets = F.sequence(
        F.lit(0), F.when(F.col("empty") <= max_minutes, F.col("empty")).otherwise(0)
    )
    is_filled = F.col("offset") > 0
    return candles.withColumn("offset", F.explode(offsets)).select(
        "symbol",
        shift_time("bucket_start", F.col("offset") * MINUTE).alias("minute_start"),
        "close",
        F.when(is_filled, 0.0).otherwise(F.col("volume")).alias("volume"),
        is_filled.alias("filled"),
    )
