"""Maintenance jobs for stored bars. A bar ``source`` is a location for ``sources.bar_store.read_history``."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wickflow.operators import backup, quality
from wickflow.operators.bars import BAR_VALUES, compact, current_bars
from wickflow.schemas import BACKFILL_BARS, BAR_HISTORY, BAR_KEY, BOOLEAN, LONG
from wickflow.sources.archive import Archive
from wickflow.sources.bar_store import read_history
from wickflow.sources.revisions import MergeRule
from wickflow.sources.tables import open_table
from wickflow.workspace import materialize

CURRENT_BARS = StructType([BAR_HISTORY[name] for name in backup.MERGED_COLUMNS])
COMPACTED_BARS = (
    StructType(
        [BAR_HISTORY[name] for name in (*BAR_KEY, "market", "bar_id", *BAR_VALUES)]
    )
    .add("stored_rows", LONG)
    .add("version_count", LONG)
    .add("revised", BOOLEAN)
)


def compact_history(spark: SparkSession, *, source: str, target: str) -> None:
    """Write the current bars, with counts of the rows they replace, to a new table."""
    open_table(spark, target).create(compact(read_history(spark, source)))


def load_current_bars(spark: SparkSession, *, source: str, target: str) -> None:
    """Store the current bars as a keyed table that backfills can be merged into."""
    open_table(spark, target).load(
        current_bars(read_history(spark, source)).select(*CURRENT_BARS.names), BAR_KEY
    )


def merge_backfill(
    spark: SparkSession, *, source: str, target: str, quarantine: str
) -> DataFrame:
    """Upsert validated backfill bars into a table of current bars, filling gaps and applying corrections.

    Returns each backup bar's ``merge_action``. The upsert is idempotent, even when retried after a failure.
    """
    table = open_table(spark, target)
    validated = quality.validate_bars(open_table(spark, source).read(BACKFILL_BARS))
    open_table(spark, quarantine).publish(quality.filter_rejected(validated))
    existing = table.read_around(CURRENT_BARS, backup.filter_final_bars(validated))
    merged = backup.merge_bars(
        existing, backup.latest_backup_bars(validated), keep_unmatched=False
    )
    actions = materialize(merged, "merge-actions")
    table.merge(
        actions.where(backup.is_changed()).select(*CURRENT_BARS.names),
        MergeRule(BAR_KEY),
    )
    return actions.select(*BAR_KEY, "merge_action")


def compact_table(spark: SparkSession, *, target: str) -> None:
    """Compact the date partitions of a bar or signal table that have many small files or pending changes."""
    open_table(spark, target).compact()


def archive_history(spark: SparkSession, *, source: str, target: str) -> None:
    """Write the current bars to the archive."""
    Archive(spark, target).write(current_bars(read_history(spark, source)))


def repair_archive(spark: SparkSession, *, source: str, target: str) -> DataFrame:
    """Merge late bars and corrections into the archive, and return the additions and removals per rewritten day."""
    return Archive(spark, target).repair(current_bars(read_history(spark, source)))


def dedupe_archive(spark: SparkSession, *, target: str) -> None:
    """Remove the duplicate and superseded bars that a stream has archived. The stream can resume afterwards."""
    Archive(spark, target).drop_superseded()


def read_archive(
    spark: SparkSession,
    *,
    source: str,
    market: str,
    first_day: dt.date,
    last_day: dt.date
) -> DataFrame:
    """Read one market's archived bars for an inclusive UTC date range."""
    return Archive(spark, source).read_range(market, first_day, last_day)
