"""Merge and reconcile bars from the backup feed with the stored bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickflow.functions.numbers import any_of
from wickflow.functions.times import utc_date
from wickflow.operators import quality
from wickflow.operators.bars import BAR_VALUES
from wickflow.operators.relational import last_n_per_group
from wickflow.schemas import BAR_KEY, OHLC, OHLCV

MERGED_COLUMNS = (*BAR_KEY, "market", *BAR_VALUES)


def filter_final_bars(validated_backfill: DataFrame) -> DataFrame:
    """Return accepted rows whose ``closed`` flag is true or null, without deduplicating."""
    return quality.filter_accepted(validated_backfill).where(
        ~F.col("closed").eqNullSafe(False)
    )


def latest_backup_bars(validated_backfill: DataFrame) -> DataFrame:
    """Return the latest accepted, final backup bar for each symbol and bar time."""
    return last_n_per_group(
        filter_final_bars(validated_backfill), BAR_KEY, "backfill_id"
    ).select(*MERGED_COLUMNS)


def _join_stored_and_backup(
    stored: DataFrame, backup: DataFrame, how: str = "full"
) -> DataFrame:
    bar = F.struct("market", *BAR_VALUES)
    left = stored.select(*BAR_KEY, bar.alias("stored"))
    right = backup.select(*BAR_KEY, bar.alias("backup"))
    return left.join(right, list(BAR_KEY), how)


def _differs(name: str) -> Column:
    return F.col(f"stored.{name}") != F.col(f"backup.{name}")


def merge_bars(
    stored: DataFrame, backup: DataFrame, *, keep_unmatched: bool = True
) -> DataFrame:
    """Upsert backup bars into the stored bars. Both inputs must have one row per symbol and bar time.

    ``merge_action`` is ``inserted`` or ``updated`` when the backup bar is used, ``confirmed``
    when prices and volume match, and ``kept`` when there is no backup bar. ``kept`` rows
    are omitted if ``keep_unmatched`` is false.
    """
    action = (
        F.when(F.isnull("stored"), "inserted")
        .when(F.isnull("backup"), "kept")
        .when(any_of(map(_differs, OHLCV)), "updated")
        .otherwise("confirmed")
    )
    merged = _join_stored_and_backup(
        stored, backup, "full" if keep_unmatched else "right"
    ).withColumn("merge_action", action)
    selected_bar = F.when(is_changed(), F.col("backup")).otherwise(F.col("stored"))
    return merged.withColumn("winner", selected_bar).select(
        *BAR_KEY, "winner.*", "merge_action"
    )


def is_changed() -> Column:
    """Return whether a merged row was inserted or updated from the backup feed."""
    return F.col("merge_action").isin("inserted", "updated")


def reconcile(
    stored: DataFrame, backup: DataFrame, tolerance: float = quality.PRICE_TOLERANCE
) -> DataFrame:
    """Report matched and unmatched bar counts, and price and volume mismatches, per symbol and UTC day."""
    price_diff = F.greatest(
        *(F.abs(F.col(f"stored.{name}") - F.col(f"backup.{name}")) for name in OHLC)
    )
    return (
        _join_stored_and_backup(stored, backup)
        .groupBy("symbol", utc_date("bar_time").alias("bar_date"))
        .agg(
            F.count(price_diff).alias("paired"),
            F.count_if(F.isnull("backup")).alias("only_stored"),
            F.count_if(F.isnull("stored")).alias("only_backup"),
            F.count_if(price_diff >= tolerance).alias("price_mismatches"),
            F.count_if(_differs("volume")).alias("volume_mismatches"),
            F.max(price_diff).alias("max_price_gap"),
        )
    )
