"""Column expressions for candlestick features and OHLCV aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def candle_features() -> dict[str, Column]:
    """Return a bar's range, body size, shadows and bullish flag. Values are not clamped, so shadows may be negative."""
    open_ = F.col("open")
    high = F.col("high")
    low = F.col("low")
    close = F.col("close")
    return {
        "price_range": high - low,
        "body_size": F.abs(close - open_),
        "upper_shadow": high - F.greatest(open_, close),
        "lower_shadow": F.least(open_, close) - low,
        "is_bullish": close > open_,
    }


def typical_price() -> Column:
    """Return the mean of the high, low and close prices."""
    return (F.col("high") + F.col("low") + F.col("close")) / 3


def candle_aggregates() -> list[Column]:
    """Return aggregate expressions that roll up bars with distinct ``bar_time`` values into a longer candle."""
    return [
        F.min_by("open", "bar_time").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "bar_time").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("trades").alias("trades"),
        F.count("*").alias("bar_count"),
    ]
