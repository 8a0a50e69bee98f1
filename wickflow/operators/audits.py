"""Operational reports on the topics and the bar store: data loss, latency, duplicates and hot keys."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickflow.functions.times import SECOND, elapsed, utc_date
from wickflow.operators.relational import last_n_per_group
from wickflow.operators.series import MAX, Series
from wickflow.operators.skew import KeyProfile, collapse_hot_duplicates
from wickflow.schemas import BAR_KEY

# Quantile sketches have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# HyperLogLog sketches use 2**14 buckets, for a standard error of 0.8%.
_HLL_BITS = 14


def missing_offset_ranges(messages: DataFrame) -> DataFrame:
    """Find the offset ranges missing between consecutive stored messages in each topic partition."""
    partition_cols = ["topic", "topic_partition"]
    profile = KeyProfile.measure(messages, partition_cols, "topic_offset")
    if profile.piled_up:
        # Among messages with the same offset, only the first and last can be adjacent to a gap.
        message = F.struct("message_id", "broker_time")
        bounds = messages.groupBy(*partition_cols, "topic_offset").agg(
            F.array(F.min(message), F.max(message)).alias("ends")
        )
        messages = bounds.select(*partition_cols, "topic_offset", F.inline("ends"))
    series = Series.of(
        messages,
        partition_cols,
        "topic_offset",
        before=1,
        ties=["message_id"],
        profile=profile,
    )
    pairs = series.with_columns(
        lower=series.lag("topic_offset"), time_before=series.lag("broker_time")
    ).frame()
    previous_offset = F.col("lower")
    current_offset = F.col("topic_offset")
    return pairs.where(current_offset - 1 > previous_offset).select(
        "topic",
        "topic_partition",
        (previous_offset + 1).alias("first_missing"),
        (current_offset - 1).alias("last_missing"),
        (current_offset - previous_offset - 1).alias("missing_count"),
        "time_before",
        F.col("broker_time").alias("time_after"),
    )


def late_bar_audit(history: DataFrame) -> DataFrame:
    """Count each symbol's stored rows as retry duplicates, in-order bars, repeated bar times or late bars."""
    timestamped = history.where(F.isnotnull("bar_time"))
    profile = KeyProfile.measure(
        timestamped, ["symbol"], "bar_id", row_count=history.count()
    )
    collapsed = collapse_hot_duplicates(timestamped.select(*BAR_KEY, "bar_id"), profile)
    series = Series.of(collapsed, ["symbol"], "bar_id", before=1, profile=profile)
    with_max_time = series.running(
        include_current=False, newest=(MAX, F.col("bar_time"))
    )
    flagged = with_max_time.with_columns(
        is_copy=series.lag("bar_id").eqNullSafe(F.col("bar_id"))
    ).frame()
    # Only the first arrival for a bar time counts as late or in order; the rest are repeats.
    bar_stats = flagged.groupBy(*BAR_KEY).agg(
        F.sum("copies").alias("stored"),
        F.count_if(~F.col("is_copy")).alias("arrivals"),
        F.min_by(
            elapsed("bar_time", "newest"), F.when(~F.col("is_copy"), F.col("bar_id"))
        ).alias("behind"),
    )
    is_late = F.col("behind") > 0
    return bar_stats.groupBy("symbol").agg(
        F.sum("stored").alias("stored_rows"),
        F.sum(F.col("stored") - F.col("arrivals")).alias("retry_copies"),
        (F.count("*") - F.count_if(is_late)).alias("in_order_bars"),
        F.sum(F.col("arrivals") - 1).alias("repeated_bars"),
        F.count_if(is_late).alias("late_bars"),
        F.max(F.when(is_late, F.col("behind") / SECOND)).alias("max_seconds_behind"),
    )


def delay_percentiles(history: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 delay from a bar's start to its arrival, per day and market."""
    percentiles = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    delay = elapsed("bar_time", "received_at") / SECOND
    return (
        history.where(F.isnotnull("bar_time"))
        .groupBy("market", utc_date("received_at").alias("received_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.percentile_approx(
                delay, list(percentiles.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(percentiles)}
        )
        .drop("quantiles")
    )


def active_symbols(history: DataFrame) -> DataFrame:
    """Estimate distinct symbol and bar counts per market by day, by month and overall.

    HyperLogLog sketches are built once at daily grain, then unioned for the coarser grains.
    """
    daily_sketches = (
        history.where(F.isnotnull("bar_time"))
        .groupBy("market", utc_date("bar_time").alias("day"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(F.xxhash64("symbol"), _HLL_BITS).alias("symbols"),
            F.hll_sketch_agg(F.xxhash64(*BAR_KEY), _HLL_BITS).alias("bars"),
        )
    )
    starts = {
        "day": F.col("day"),
        "month": F.trunc("day", "month"),
        "all": F.lit(None).cast("date"),
    }
    periods = (
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    )
    return (
        daily_sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("market", "grain", "period_start")
        .agg(
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("symbol_count"),
            F.hll_sketch_estimate(F.hll_union_agg("bars")).alias("bar_count"),
        )
    )


def hot_message_keys(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the keys that account for at least ``min_share`` of their topic's messages, with exact counts."""
    counts = messages.groupingSets(
        [["topic"], ["topic", "message_key"]], "topic", "message_key"
    ).agg(F.count("*").alias("message_count"))
    # At most 1 / min_share keys can qualify. Keep one extra row for the topic total, which ranks highest.
    top_keys = last_n_per_group(
        counts, ["topic"], "message_count", count=math.ceil(1 / min_share) + 1
    )
    with_totals = top_keys.withColumn(
        "topic_messages", F.max("message_count").over(Window.partitionBy("topic"))
    )
    return with_totals.where(
        F.isnotnull("message_key")
        & (F.col("message_count") / F.col("topic_messages") >= min_share)
    )
