"""Merge-on-read upserts: changes are appended to a revision log and resolved by key at read time."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickflow.sources.files import Folder, WrittenFolder
from wickflow.sources.inputs import create_empty_df

REVISION_COLUMN = "_revision"

_REVISION_DIR_PATTERN = re.compile(r"revision-(\d+)-(.*)")
_COMPACTED_LABEL = "summary"
_REVISIONS_PER_SUMMARY = 16


@dataclass(frozen=True)
class MergeRule:
    """A rule that keeps the rows with the highest ``order`` values per ``key``, breaking ties by latest revision.

    The ``totals`` columns are summed over all rows of the key. Without ``order`` and ``totals``, a key
    may have multiple rows, which are replaced together.
    """

    key: Sequence[str]
    order: Sequence[str] = ()
    totals: Sequence[str] = ()

    def resolve(self, rows: DataFrame) -> DataFrame:
        """Return the current rows for each key. ``rows`` must include the ``_revision`` column."""
        key_window = Window.partitionBy(*self.key)
        rank = F.rank().over(
            key_window.orderBy(*map(F.desc, (*self.order, REVISION_COLUMN)))
        )
        aggregates = {
            REVISION_COLUMN: F.max(REVISION_COLUMN).over(key_window),
            **{name: F.sum(name).over(key_window) for name in self.totals},
        }
        return (
            rows.withColumn("_rank", rank)
            .withColumns(aggregates)
            .where("_rank = 1")
            .drop("_rank")
        )


class RevisionLog:
    """A single-writer change log of numbered Parquet folders. A compacted revision supersedes all earlier ones."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._written: list[tuple[int, WrittenFolder]] = []

    def last_label(self) -> str | None:
        """Return the label of the latest appended revision, if any, ignoring compactions."""
        return next(
            (
                label
                for _, label in reversed(self._entries())
                if label != _COMPACTED_LABEL
            ),
            None,
        )

    def are_many(self) -> bool:
        """Return whether enough revisions have accumulated to trigger compaction."""
        return len(self._current()) > _REVISIONS_PER_SUMMARY

    def read(self, schema: StructType, without: str | None = None) -> DataFrame:
        """Read rows with their ``_revision`` from the last compaction onward, skipping revisions labelled ``without``."""
        return self._read(
            [self._path(*entry) for entry in self._current() if entry[1] != without],
            schema,
        )

    def append(self, rows: DataFrame, label: str) -> DataFrame:
        """Append a revision unless the latest one already has this label, and return its stored rows."""
        number = self._last_number() + (label != self.last_label())
        self._write(
            number, label, rows.withColumn(REVISION_COLUMN, F.lit(number).cast("long"))
        )
        return self._read([self._path(number, label)], rows.schema).drop(
            REVISION_COLUMN
        )

    def summarise(self, rows: DataFrame) -> None:
        """Write ``rows`` as a compacted revision and delete this run's revisions that readers no longer need."""
        min_retained_revision = self._current()[0][0]
        self._write(self._last_number() + 1, _COMPACTED_LABEL, rows)
        while self._written[0][0] < min_retained_revision:
            self._written.pop(0)[1].discard()

    def _entries(self) -> list[tuple[int, str]]:
        return sorted(
            (int(match[1]), match[2])
            for match in map(
                _REVISION_DIR_PATTERN.fullmatch, self._folder.names("revision-")
            )
        )

    def _current(self) -> list[tuple[int, str]]:
        entries = self._entries()
        return entries[
            max(
                (
                    index
                    for index, entry in enumerate(entries)
                    if entry[1] == _COMPACTED_LABEL
                ),
                default=0,
            ) :
        ]

    def _last_number(self) -> int:
        return max((number for number, _ in self._entries()), default=0)

    def _path(self, number: int, label: str) -> str:
        return f"{self._folder.path}/revision-{number}-{label}"

    def _write(self, number: int, label: str, rows: DataFrame) -> None:
        if revision_dir := self._folder.write_once(
            f"revision-{number}-{label}", rows.write
        ):
            self._written.append((number, revision_dir))

    def _read(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        spark = self._folder.spark
        stored_schema = StructType(list(schema)).add(REVISION_COLUMN, "long")
        return (
            spark.read.schema(stored_schema).parquet(*paths)
            if paths
            else create_empty_df(spark, stored_schema)
        )
