"""Output tables backed by a folder or a database.

A location is a path on any Hadoop file system, or a JDBC URL followed by ``#table_name``. Each table
must always use the same one of these write modes:

* ``create``: a one-time write, for the result of a batch job.
* ``append_once``: idempotent batch appends, for logs and for tables that another job streams.
* ``append_by_day``: date-partitioned batch appends, for large tables queried by time and symbol.
* ``load`` and ``merge``: upserts by key.
* ``publish``: repeated full refreshes, for small reports.
"""

import datetime as dt
import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from wickflow.functions.times import utc_date, within_days
from wickflow.sources.database import DatabaseTable
from wickflow.sources.files import Folder
from wickflow.sources.partitions import PartitionedFolder
from wickflow.sources.revisions import REVISION_COLUMN, MergeRule, RevisionLog
from wickflow.sources.snapshots import SnapshotStore

_DATE_COLUMN = "bar_date"
_LAYOUT_FILE = "_layout.json"


class Table(Protocol):
    """Common interface for folder-backed and database tables."""

    def exists(self) -> bool:
        """Return whether the table has been written to."""

    def read(
        self,
        schema: StructType,
        first_day: dt.date | None = None,
        last_day: dt.date | None = None,
    ) -> DataFrame:
        """Read the columns of ``schema`` (null if missing), optionally filtering ``bar_time`` to a UTC date range."""

    def read_around(self, schema: StructType, candidates: DataFrame) -> DataFrame:
        """Recover any interrupted write, then read at least the rows matching the timestamps in ``candidates``."""

    def days(self) -> list[dt.date]:
        """Return the sorted partition dates, or an empty list if the table is not partitioned by date."""

    def create(self, rows: DataFrame) -> None:
        """Write a new table, failing if it already exists."""

    def append_once(self, rows: DataFrame, label: str) -> None:
        """Append ``rows`` atomically, unless a batch with this label was already appended."""

    def append_by_day(self, rows: DataFrame, label: str) -> None:
        """Append like :meth:`append_once`, except that readers may briefly see only some of a batch's date partitions."""

    def load(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Bulk upsert rows by a key that includes ``bar_time``. Rows with other keys are preserved."""

    def merge(
        self, changes: DataFrame, rule: MergeRule, label: str | None = None
    ) -> None:
        """Upsert rows by ``rule``, at a cost proportional to the size of ``changes``. A retried batch is applied once."""

    def publish(self, rows: DataFrame) -> None:
        """Atomically replace the table's contents."""

    def compact(self) -> None:
        """Compact storage for faster reads without changing the data. Must not run concurrently with writes."""


def open_table(spark: SparkSession, location: str) -> Table:
    """Open the table at a path or a ``jdbc:...#name`` location."""
    if location.startswith("jdbc:"):
        url, _, name = location.rpartition("#")
        return DatabaseTable(spark, url, name)
    return FolderTable(Folder(spark, location))


class _TableLayout(NamedTuple):
    """A table's schema and merge rule. ``rule`` is ``None`` for append-only, date-partitioned tables."""

    schema: StructType
    rule: MergeRule | None

    @property
    def time(self) -> str | None:
        """The timestamp column used to derive the partition date, if any."""
        key = self.rule.key if self.rule else ["bar_time"]
        return next(
            (
                name
                for name in key
                if isinstance(self.schema[name].dataType, TimestampType)
            ),
            None,
        )

    def dated(self, rows: DataFrame) -> DataFrame:
        """Add the UTC date partition column to ``rows``."""
        return rows.withColumn(_DATE_COLUMN, utc_date(self.time))


class FolderTable:
    """A Parquet table with one subfolder per appended batch, published version or UTC date.

    Date partitions are sorted by symbol and time. Upserts are appended to ``_changes`` and merged on
    read, then compacted into their date partitions once enough accumulate to justify the rewrite.
    """

    def __init__(self, folder: Folder):
        self._folder = folder
        self._versions = SnapshotStore(folder)
        self._changes = RevisionLog(folder / "_changes")

    def exists(self) -> bool:
        return self._folder.exists()

    def read(
        self,
        schema: StructType,
        first_day: dt.date | None = None,
        last_day: dt.date | None = None,
    ) -> DataFrame:
        if layout := self._layout():
            bounds = (first_day or dt.date.min).isoformat(), (
                last_day or dt.date.max
            ).isoformat()
            rows = self._current(
                layout,
                (
                    (lambda day: bounds[0] <= day <= bounds[1])
                    if first_day or last_day
                    else None
                ),
            )
        else:
            rows = self._folder.spark.read.schema(schema).parquet(
                (self._versions.latest() or self._folder).path
            )
        return _align_to_schema(
            rows.where(within_days("bar_time", first_day, last_day)), schema
        )

    def read_around(self, schema: StructType, candidates: DataFrame) -> DataFrame:
        if not (layout := self._layout()):
            return (
                self.read(schema)
                if self.exists()
                else _align_to_schema(candidates.limit(0), schema)
            )
        self._days(layout).recover()
        return _align_to_schema(
            self._current(
                layout, _collect_partition_dates(layout.dated(candidates)).__contains__
            ),
            schema,
        )

    def days(self) -> list[dt.date]:
        return [
            dt.date.fromisoformat(day)
            for day in self._day_names()
            if len(day) == 10 and day >= "0001"
        ]

    def create(self, rows: DataFrame) -> None:
        rows.write.parquet(self._folder.path)

    def append_once(self, rows: DataFrame, label: str) -> None:
        self._allow_only("batch=")
        self._folder.append_batch(rows, label)

    def append_by_day(self, rows: DataFrame, label: str) -> None:
        layout = self._declare(rows.schema, None)
        self._days(layout).append_once(layout.dated(rows), label)

    def load(self, rows: DataFrame, key: Sequence[str]) -> None:
        if self._day_names() or self._changes.last_label():
            self.merge(rows, MergeRule(key))
            self.compact()
        else:
            layout = self._declare(rows.schema, MergeRule(key))
            self._days(layout).overwrite(
                layout.dated(rows).withColumn(REVISION_COLUMN, F.lit(0).cast("long"))
            )

    def merge(
        self, changes: DataFrame, rule: MergeRule, label: str | None = None
    ) -> None:
        layout = self._declare(changes.schema, rule)
        if label and label == self._changes.last_label():
            return
        if self._changes.are_many():
            self._tidy(layout)
        self._changes.append(
            _align_to_schema(changes, layout.schema), label or uuid.uuid4().hex
        )

    def publish(self, rows: DataFrame) -> None:
        self._allow_only("version=")
        self._versions.write(rows)

    def compact(self) -> None:
        layout = self._layout()
        if layout and not layout.rule:
            partitions = self._days(layout)
            partitions.rewrite(partitions.fragmented(), lambda df: df)
        elif layout and self._changes.last_label():
            self._tidy(layout, thoroughly=True)

    def _tidy(self, layout: _TableLayout, thoroughly: bool = False) -> None:
        """Compact the change log, merging it into the affected partitions if forced or at least 25% of their size."""
        changes = self._changes.read(layout.schema)
        if not layout.time:
            self._changes.summarise(layout.rule.resolve(changes))
            return
        partitions = self._days(layout)
        affected_partitions = partitions.subfolders_of(layout.dated(changes))
        change_bytes = sum(
            Folder(self._folder.spark, path).size() for path in changes.inputFiles()
        )
        if thoroughly or 4 * change_bytes >= sum(
            (self._folder / name).size() for name in affected_partitions
        ):
            partitions.rewrite(
                affected_partitions,
                lambda base_df: _apply_changes(layout, base_df, layout.dated(changes)),
            )
            changes = changes.limit(0)
        self._changes.summarise(changes.hint("rebalance"))

    def _current(
        self, layout: _TableLayout, date_predicate: Callable[[str], bool] | None
    ) -> DataFrame:
        """Read the current rows, optionally pruned by ``date_predicate``. Only partitions with changes are shuffled."""
        changes = self._changes.read(layout.schema)
        if not layout.time:
            return layout.rule.resolve(changes)
        partitions = self._days(layout)
        changes = layout.dated(changes)
        changed_dates = sorted(
            filter(
                date_predicate,
                _collect_partition_dates(changes) if self._changes.last_label() else (),
            )
        )
        if date_predicate:
            selected_dates = list(filter(date_predicate, self._day_names()))
            base_df = partitions.read(
                [f"{_DATE_COLUMN}={day}" for day in selected_dates]
            ).where(_build_date_filter(selected_dates))
        else:
            base_df = partitions.read_all()
        if not changed_dates:
            return base_df
        merged_df = _apply_changes(
            layout,
            base_df.where(_build_date_filter(changed_dates)),
            changes.where(_build_date_filter(changed_dates)),
        )
        return base_df.where(~_build_date_filter(changed_dates)).unionByName(merged_df)

    def _day_names(self) -> list[str]:
        return [
            name.removeprefix(f"{_DATE_COLUMN}=")
            for name in self._folder.names(f"{_DATE_COLUMN}=")
        ]

    def _days(self, layout: _TableLayout) -> PartitionedFolder:
        schema = StructType(list(layout.schema))
        schema = schema.add(REVISION_COLUMN, "long") if layout.rule else schema
        sort_columns = [
            name for name in ("symbol", layout.time) if name in schema.names
        ]
        return PartitionedFolder(
            self._folder, schema.add(_DATE_COLUMN, "date"), [_DATE_COLUMN], sort_columns
        )

    def _layout(self) -> _TableLayout | None:
        if not (self._folder / _LAYOUT_FILE).exists():
            return None
        schema, rule = json.loads((self._folder / _LAYOUT_FILE).read_text())
        return _TableLayout(StructType.fromJson(schema), rule and MergeRule(**rule))

    def _declare(self, schema: StructType, rule: MergeRule | None) -> _TableLayout:
        """Persist the layout metadata that readers need, or validate ``rule`` against the existing layout."""
        rule = rule and MergeRule(*map(list, asdict(rule).values()))
        if not (layout := self._layout()):
            self._allow_only(None)
            (self._folder / _LAYOUT_FILE).write_text(
                json.dumps([schema.toNullable().jsonValue(), rule and asdict(rule)])
            )
        elif layout.rule != rule:
            raise ValueError(
                f"{self._folder.path} is written by {layout.rule or 'appending'}"
            )
        return layout or _TableLayout(schema.toNullable(), rule)

    def _allow_only(self, allowed_prefix: str | None) -> None:
        """Raise if the table already uses a different write mode, since mixing modes would make it unreadable."""
        if any(
            self._folder.holds(prefix)
            for prefix in ("part-", "batch=", "version=", _LAYOUT_FILE)
            if prefix != allowed_prefix
        ):
            raise ValueError(
                f"{self._folder.path} holds a table that is written in another way"
            )


def _apply_changes(
    layout: _TableLayout, base_df: DataFrame, changes: DataFrame
) -> DataFrame:
    """Merge ``changes`` into ``base_df``, skipping revisions that were already applied."""
    rule = replace(layout.rule, key=[_DATE_COLUMN, *layout.rule.key])
    combined_df = base_df.withColumn("_held", F.col(REVISION_COLUMN)).unionByName(
        changes, allowMissingColumns=True
    )
    is_applied = F.isnull("_held") & (
        F.col(REVISION_COLUMN) <= F.max("_held").over(Window.partitionBy(*rule.key))
    )
    return rule.resolve(
        combined_df.withColumn("_held", is_applied.eqNullSafe(True))
        .where("NOT _held")
        .drop("_held")
    )


def _collect_partition_dates(df: DataFrame) -> set[str]:
    return {
        row[0]
        for row in df.select(F.col(_DATE_COLUMN).cast("string")).distinct().collect()
    }


def _build_date_filter(dates: Sequence[str]) -> Column:
    return F.col(_DATE_COLUMN).cast("string").isin(dates)


def _align_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Project ``rows`` onto ``schema``, filling missing columns with null."""
    return rows.to(schema.toNullable())
