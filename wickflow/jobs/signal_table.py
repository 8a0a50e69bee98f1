"""Jobs that build, repair and export the signal table."""

import pkgutil
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickflow.models.sentiment import (
    SentimentClassifier,
    fit_ngram_classifier,
    make_llm_classifier,
    sentiment_signals,
)
from wickflow.operators import backup, quality
from wickflow.operators.bars import current_bars, filter_usable
from wickflow.operators.detectors import BUILT_IN_DETECTORS, Detector
from wickflow.operators.series import Series
from wickflow.operators.signals import (
    SIGNAL_SOURCE_COLUMNS,
    all_signals,
    reach,
    score,
    signal_rows,
)
from wickflow.operators.skew import KeyProfile, lookup_join
from wickflow.operators.slices import prune_by_hours, periods_around, filter_to_periods
from wickflow.schemas import BACKFILL_BARS, BAR_KEY, OHLCV, SIGNAL_KEY, SIGNAL_TABLE
from wickflow.sources.bar_store import read_history
from wickflow.sources.export import write_export
from wickflow.sources.revisions import MergeRule
from wickflow.sources.tables import open_table
from wickflow.workspace import Scratch, materialize


def backfill_signals(
    spark: SparkSession,
    *,
    source: str,
    target: str,
    detectors: Sequence[Detector] = BUILT_IN_DETECTORS,
) -> None:
    """Score all stored bars in time order and upsert their signals. Other signals in the table are preserved."""
    open_table(spark, target).load(
        all_signals(read_history(spark, source), detectors), SIGNAL_KEY
    )


def repair_signals(
    spark: SparkSession,
    *,
    source: str,
    backfill: str,
    target: str,
    detectors: Sequence[Detector] = BUILT_IN_DETECTORS,
) -> DataFrame:
    """Incrementally update the signal table from backfilled bars, and return the signals that changed.

    A changed bar affects only its own signals and those of bars whose lookback window includes it.
    Only the surrounding periods are rescored, and only signals that differ are written. The result
    includes ``old_direction``, which is null for new signals.
    """
    table = open_table(spark, target)
    history = filter_usable(read_history(spark, source))
    with Scratch() as scratch:
        backup_bars = backup.latest_backup_bars(
            quality.validate_bars(open_table(spark, backfill).read(BACKFILL_BARS))
        )
        backup_bars = scratch.table(backup_bars, "backup-bars")
        pruned_history = prune_by_hours(history, backup_bars)
        matched_bars = current_bars(
            lookup_join(
                pruned_history,
                backup_bars.select(*BAR_KEY),
                BAR_KEY,
                "semi",
                spread_by=["bar_id"],
            )
        )
        changed_bars = backup.merge_bars(
            matched_bars, backup_bars, keep_unmatched=False
        ).where(backup.is_changed())
        changed_bars = scratch.table(
            changed_bars.select(*SIGNAL_SOURCE_COLUMNS, *OHLCV), "changed-bars"
        )
        recomputed = scratch.table(
            _compute_affected_signals(changed_bars, history, detectors, scratch),
            "fresh-signals",
        )
        existing = prune_by_hours(
            table.read_around(SIGNAL_TABLE, recomputed), recomputed
        )
        changes = materialize(_changed_signals(recomputed, existing), "changed-signals")
    if not changes.isEmpty():
        table.merge(changes.drop("old_direction"), MergeRule(SIGNAL_KEY))
    return changes


def _changed_signals(recomputed: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the new or changed signals. Only the key, direction and hash of existing signals are shuffled."""
    old = existing.select(
        *SIGNAL_KEY,
        F.col("direction").alias("old_direction"),
        _values_hash().alias("old_hash"),
    )
    is_unchanged = F.col("direction").eqNullSafe(
        F.col("old_direction")
    ) & _values_hash().eqNullSafe(F.col("old_hash"))
    return (
        recomputed.join(old, list(SIGNAL_KEY), "left")
        .where(~is_unchanged)
        .select(*SIGNAL_TABLE.names, "old_direction")
    )


def _values_hash() -> Column:
    """Return a 64-bit hash of a signal's non-key columns. xxhash64 skips nulls, so null flags are hashed too."""
    value_cols = [name for name in SIGNAL_TABLE.names if name not in SIGNAL_KEY]
    return F.xxhash64(*value_cols, *map(F.isnull, value_cols))


def _compute_affected_signals(
    changed_bars: DataFrame,
    history: DataFrame,
    detectors: Sequence[Detector],
    scratch: Scratch,
) -> DataFrame:
    """Recompute signals for the changed bars and for bars whose lookback window includes one."""
    lookback = reach(detectors)
    history = lookup_join(
        history,
        changed_bars.select("symbol").distinct(),
        ["symbol"],
        "semi",
        spread_by=["bar_id"],
    )
    anchors = changed_bars.selectExpr(
        "symbol", "bar_time AS time", f"{lookback} AS before", f"{lookback} AS after"
    )
    periods = scratch.table(
        periods_around(history, anchors, has_versions=True), "touched-periods"
    )
    context_bars = filter_to_periods(history, periods).select(
        *changed_bars.columns, "bar_id", F.lit(False).alias("is_changed")
    )
    bars = context_bars.unionByName(
        changed_bars.withColumn("is_changed", F.lit(True)), allowMissingColumns=True
    )
    row_count = (
        periods.select("rows")
        .union(changed_bars.select(F.lit(1)))
        .agg(F.sum("rows"))
        .first()[0]
        or 0
    )
    profile = KeyProfile.measure(bars, ["symbol"], "bar_time", row_count=row_count)
    series = Series.of(
        bars,
        ["symbol"],
        "bar_time",
        before=lookback,
        version=["is_changed", "bar_id"],
        profile=profile,
    )
    is_affected = F.bool_or("is_changed").over(
        series.preceding(lookback, include_current=True)
    )
    return signal_rows(
        score(series.with_columns(affected=is_affected), detectors)
        .frame()
        .where("affected"),
        detectors,
    )


def add_sentiment(
    spark: SparkSession,
    *,
    source: str,
    target: str,
    text_model: str | None = None,
    judge: SentimentClassifier | None = None,
) -> None:
    """Upsert language-model sentiment signals for each symbol's recent bars into the signal table.

    ``text_model`` specifies a function as ``module:function``. It runs on the executors, takes a list of
    prompts and returns the responses. By default, an n-gram model is trained on the stored bars.
    """
    history = read_history(spark, source)
    if judge is None:
        judge = (
            make_llm_classifier(pkgutil.resolve_name(text_model), text_model)
            if text_model
            else fit_ngram_classifier(history)
        )
    open_table(spark, target).merge(
        sentiment_signals(history, judge), MergeRule(SIGNAL_KEY)
    )


def export_signals(
    spark: SparkSession, *, source: str, target: str, compression: str = "gzip"
) -> None:
    """Export a signal table as JSON, partitioned by market, symbol and day.

    The files are gzipped, unless ``compression`` specifies another codec or is ``none``.
    """
    write_export(open_table(spark, source).read(SIGNAL_TABLE), target, compression)
