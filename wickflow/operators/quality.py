"""Data quality rules for bars, and the filters and reports built on them.

Rules are ordered, and a bar's reject reason is the first one it violates. Validation extends the
cleaning rules; storage and scoring each extend the validation rules.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickflow.functions.candles import candle_features
from wickflow.functions.numbers import all_finite, any_of, is_missing
from wickflow.functions.times import parse_iso_time, utc_date
from wickflow.operators.relational import with_columns_no_inline
from wickflow.schemas import OHLC, OHLCV

# Absolute tolerance for price comparisons, to allow for rounding in the feed.
PRICE_TOLERANCE = 0.0001

CLEANING_RULES = ("missing_field", "bad_price", "bad_volume", "high_below_low")
VALIDATION_RULES = (
    *CLEANING_RULES,
    "high_not_highest",
    "low_not_lowest",
    "price_mismatch",
    "zero_volume",
)
STORAGE_RULES = (*VALIDATION_RULES, "bad_time")
SCORING_RULES = (*VALIDATION_RULES, "not_finite", "bad_time", "no_market")


def _violations(tolerance: float) -> dict[str, Column]:
    high = F.col("high")
    low = F.col("low")
    price = F.col("price")
    volume = F.col("volume")
    # Spark orders NaN above every number: it is neither zero nor negative, and always a mismatch.
    return {
        "missing_field": F.isnull("symbol") | any_of(is_missing(name) for name in OHLC),
        "bad_price": price.isNull() | (price <= 0),
        "bad_volume": volume.isNull() | (volume < 0),
        "high_below_low": high < low,
        "high_not_highest": high < F.greatest("open", "close") - tolerance,
        "low_not_lowest": low > F.least("open", "close") + tolerance,
        "price_mismatch": F.abs(price - F.col("close")) >= tolerance,
        "zero_volume": volume == 0,
        "not_finite": ~all_finite(*OHLCV),
        "bad_time": F.isnull("bar_time"),
        "no_market": F.isnull("market"),
    }


def first_violation(rules: Sequence[str], tolerance: float = PRICE_TOLERANCE) -> Column:
    """Return the name of the first rule that a bar violates, or null if it passes all ``rules``."""
    violations = _violations(tolerance)
    return F.coalesce(*(F.when(violations[rule], rule) for rule in rules))


def clean(bars: DataFrame) -> DataFrame:
    """Drop bars with missing or impossible values."""
    return bars.where(first_violation(CLEANING_RULES).isNull())


def validate(bars: DataFrame, tolerance: float = PRICE_TOLERANCE) -> DataFrame:
    """Keep the clean bars with non-zero volume and consistent prices."""
    return bars.where(first_violation(VALIDATION_RULES, tolerance).isNull())


def enrich(bars: DataFrame, tolerance: float = PRICE_TOLERANCE) -> DataFrame:
    """Return the valid bars with candle features added."""
    return validate(bars, tolerance).withColumns(candle_features())


def with_bar_time(bars: DataFrame) -> DataFrame:
    """Add ``bar_time``, the timestamp parsed from ``time_text``; null if parsing fails."""
    return with_columns_no_inline(bars, {"bar_time": parse_iso_time("time_text")})


def validate_bars(
    bars: DataFrame,
    rules: Sequence[str] = SCORING_RULES,
    tolerance: float = PRICE_TOLERANCE,
) -> DataFrame:
    """Add ``bar_time`` and ``reject_reason`` to raw bars without dropping any rows."""
    return with_bar_time(bars).withColumn(
        "reject_reason", first_violation(rules, tolerance)
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows without a reject reason."""
    return validated.where(F.col("reject_reason").isNull()).drop("reject_reason")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows with a reject reason."""
    return validated.where(F.col("reject_reason").isNotNull())


def daily_quality_report(backfill: DataFrame) -> DataFrame:
    """Count fetched bars by outcome (accepted or reject reason) per UTC fetch date and market."""
    outcome = F.coalesce("reject_reason", F.lit("accepted")).alias("outcome")
    counts = (
        validate_bars(backfill)
        .groupBy(utc_date("fetched_at").alias("fetched_date"), "market", outcome)
        .agg(
            F.count("*").alias("bar_count"),
            F.count_distinct("symbol").alias("symbol_count"),
        )
    )
    day_total = F.sum("bar_count").over(Window.partitionBy("fetched_date", "market"))
    return counts.withColumn("outcome_share", F.col("bar_count") / day_total)
