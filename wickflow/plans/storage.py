"""Queries on the bar store, the backup feed and the archive."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickflow import schemas
from wickflow.functions.times import utc_date
from wickflow.jobs import bar_table, cleaning
from wickflow.operators import audits, backup, bars, quality, resample
from wickflow.plans.scratch import run_to_completion
from wickflow.schemas import (
    BAR_HISTORY,
    BAR_KEY,
    BAR_NUMBERS,
    CANDLE_FEATURE_FIELDS,
    LONG,
    OHLCV,
    STRING,
)
from wickflow.sources.archive import Archive
from wickflow.sources.inputs import get_input_path, read_input
from wickflow.sources.tables import open_table
from wickflow.streaming import monitors, shaping
from wickflow.workspace import new_scratch_path


def clean_backfill_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid backfill bars, mapped to the bar table's columns."""
    target = new_scratch_path(spark, "clean-backfill")
    cleaning.clean_backfill(
        spark, source=get_input_path(data_dir, "backfill_bars"), target=target
    )
    return open_table(spark, target).read(cleaning.CLEAN_BACKFILL)


def quarantine_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined backfill bars, each with the first validation rule it failed."""
    accepted_path = new_scratch_path(spark, "accepted")
    quarantine_path = new_scratch_path(spark, "quarantine")
    cleaning.split_backfill(
        spark,
        source=get_input_path(data_dir, "backfill_bars"),
        target=accepted_path,
        quarantine=quarantine_path,
    )
    string_fields = dict.fromkeys(
        ("reject_reason", "symbol", "market", "time_text"), STRING
    )
    schema = schemas.struct(
        backfill_id=LONG, **string_fields, **schemas.double_fields(*BAR_NUMBERS)
    )
    return open_table(spark, quarantine_path).read(schema)


def daily_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize validation results for the backfill bars per day and market."""
    return quality.daily_quality_report(read_input(spark, data_dir, "backfill_bars"))


def compact_bar_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the bar store to the latest row per symbol and bar time."""
    target = new_scratch_path(spark, "compacted")
    bar_table.compact_history(
        spark, source=get_input_path(data_dir, "bar_history"), target=target
    )
    return open_table(spark, target).read(bar_table.COMPACTED_BARS)


def upsert_backfill_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the backfill into the current bars table and return each bar with its merge action."""
    target = new_scratch_path(spark, "current-bars")
    quarantine_path = new_scratch_path(spark, "quarantine")
    bar_table.load_current_bars(
        spark, source=get_input_path(data_dir, "bar_history"), target=target
    )
    actions = bar_table.merge_backfill(
        spark,
        source=get_input_path(data_dir, "backfill_bars"),
        target=target,
        quarantine=quarantine_path,
    )
    merged = open_table(spark, target).read(bar_table.CURRENT_BARS)
    return merged.join(actions, list(BAR_KEY), "left").fillna({"merge_action": "kept"})


def reconcile_backup_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage and mismatches between the stored bars and the backup feed, per symbol and day."""
    backup_bars = backup.latest_backup_bars(
        quality.validate_bars(read_input(spark, data_dir, "backfill_bars"))
    )
    return backup.reconcile(
        bars.current_bars(read_input(spark, data_dir, "bar_history")), backup_bars
    )


def read_archive_range(
    spark: SparkSession,
    data_dir: str,
    market: str = "crypto",
    first_day: dt.date = dt.date(2025, 12, 31),
    last_day: dt.date = dt.date(2026, 2, 23),
) -> DataFrame:
    """Archive all bars, then read back one market's bars for a date range."""
    archive_path = new_scratch_path(spark, "archive")
    bar_table.archive_history(
        spark, source=get_input_path(data_dir, "bar_history"), target=archive_path
    )
    archived = bar_table.read_archive(
        spark,
        source=archive_path,
        market=market,
        first_day=first_day,
        last_day=last_day,
    )
    return archived.select(
        *BAR_KEY, "market", "year", "month", "day", *OHLCV, *CANDLE_FEATURE_FIELDS
    )


def repair_archive_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bars that arrived after their UTC day ended and report row count changes per archive partition."""
    history = read_input(spark, data_dir, "bar_history")
    archive = Archive(spark, new_scratch_path(spark, "archive"))
    is_late = utc_date("received_at") > utc_date("bar_time")
    archive.write(bars.current_bars(history.where(~is_late)))
    changes = archive.repair(bars.current_bars(history.where(is_late)))

    bars_after = F.col("bars_after")
    bars_added = F.col("bars_added")
    bars_removed = F.col("bars_removed")
    bar_date = utc_date("bar_time").alias("bar_date")
    daily_counts = (
        archive.read().groupBy("market", bar_date).agg(F.count("*").alias("bars_after"))
    )
    return (
        daily_counts.join(changes, ["market", "bar_date"], "full")
        .fillna(0)
        .select(
            "market",
            "bar_date",
            (bars_after - bars_added + bars_removed).alias("bars_before"),
            bars_after,
            bars_added,
            bars_removed,
            (bars_added + bars_removed > 0).alias("rewritten"),
        )
    )


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing bars that need backfilling."""
    return resample.find_bar_gaps(read_input(spark, data_dir, "bar_history"))


def late_bar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the arrival order of each symbol's bars."""
    return audits.late_bar_audit(read_input(spark, data_dir, "bar_history"))


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay percentiles, for use in tuning streaming watermarks."""
    return audits.delay_percentiles(read_input(spark, data_dir, "bar_history"))


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbol and bar counts by day, by month and overall."""
    return audits.active_symbols(read_input(spark, data_dir, "bar_history"))


def stream_dedupe_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the live stream, dropping bars that are more than an hour late."""
    target = run_to_completion(
        spark, shaping.dedupe_bars, get_input_path(data_dir, "bar_history")
    )
    return (
        open_table(spark, target)
        .read(BAR_HISTORY)
        .select(*BAR_KEY, "market", "bar_id", "received_at", *OHLCV)
    )


def stream_backup_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for bars that differ between the live and backup feeds."""
    live_path = get_input_path(data_dir, "bar_history")
    backup_path = get_input_path(data_dir, "backfill_bars")
    target = run_to_completion(
        spark, monitors.alert_on_mismatches, live_path, backup_source=backup_path
    )
    return open_table(spark, target).read(monitors.MISMATCHES)
