"""Partitioned Parquet folders with partition-level append and overwrite."""

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickflow.sources.files import Folder
from wickflow.sources.inputs import create_empty_df

_PENDING_DIR = "_pending"
_APPLIED_MARKER = "_APPLIED"
_BATCHES_DIR = "_batches"
_SMALL_FILE_BYTES = 16 * 2**20


def encode_partition_value(value: Column, safe_pattern: str) -> Column:
    """Encode a value as a short ASCII folder name that is unique even on a case-insensitive file system.

    Values that fully match ``safe_pattern`` are unchanged; others are sanitized and given a hash suffix.
    """
    sanitized = F.substring(F.regexp_replace(value, "[^A-Za-z0-9]", "_"), 1, 40)
    encoded = F.concat(sanitized, F.lit("~"), F.substring(F.sha2(value, 256), 1, 16))
    return F.when(value.rlike(rf"\A{safe_pattern}\z"), value).otherwise(encoded)


def create_partition_writer(
    df: DataFrame, partition_by: Sequence[str], order: Sequence[str] = ()
) -> DataFrameWriter:
    """Create a partitioned writer that sorts each file by ``order`` to enable data skipping on those columns.

    Rebalancing writes a small partition as one file and splits a large one across many tasks.
    """
    rebalanced_df = df.hint("rebalance", *partition_by)
    return rebalanced_df.sortWithinPartitions(*partition_by, *order).write.partitionBy(
        *partition_by
    )


def with_partition_overwrite(
    writer: DataFrameWriter, folder: Folder, first_partition_col: str
) -> DataFrameWriter:
    """Configure ``writer`` to overwrite only the partitions of ``folder`` that it has rows for."""
    if not folder.holds(f"{first_partition_col}="):
        return writer.mode("append")
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


class PartitionedFolder:
    """A partitioned Parquet folder that supports one writer at a time. Partition values must be path-safe."""

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        partition_by: Sequence[str],
        order: Sequence[str],
    ):
        self.folder = folder
        self.schema = schema
        self.partition_by = list(partition_by)
        self.order = order

    def subfolders_of(self, df: DataFrame) -> list[str]:
        """Return the distinct relative partition paths for the rows in ``df``."""
        partitions = (
            df.select(*(F.col(name).cast("string") for name in self.partition_by))
            .distinct()
            .collect()
        )
        return [
            "/".join(f"{name}={row[name]}" for name in self.partition_by)
            for row in partitions
        ]

    def read(self, subfolders: Sequence[str]) -> DataFrame:
        """Read the given subfolders without listing any others. Missing subfolders are treated as empty."""
        return self._read_paths(self._existing(subfolders))

    def read_all(self) -> DataFrame:
        """Read all partitions."""
        return self._read_saved(self.folder)

    def fragmented(self) -> list[str]:
        """Return the partitions that have too many small files and need compaction."""
        folders = {
            name: self.folder / name
            for name in self.folder.names(f"{self.partition_by[0]}=")
        }
        max_files = {
            name: 1 + folder.size() / _SMALL_FILE_BYTES
            for name, folder in folders.items()
        }
        return [
            name
            for name, folder in folders.items()
            if len(folder.names("part-")) > max_files[name]
        ]

    def append_once(self, df: DataFrame, label: str) -> None:
        """Append a batch idempotently. It is fully staged under ``label`` first, so a retry only moves the remaining files."""
        (self.folder / _BATCHES_DIR).write_once(label, self._writer(df))
        (self.folder / _BATCHES_DIR / label).move_into(self.folder)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, which must not be read from this folder."""
        self.recover()
        self._apply(df)

    def rewrite(
        self, subfolders: Sequence[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite the given partitions with the result of applying ``transform`` to their rows.

        Overwriting a partition is not atomic, and a failure midway could lose its existing rows. The
        new data is therefore fully staged first, so that :meth:`recover` can replay the write.
        """
        self.recover()
        paths = self._existing(subfolders)
        transformed_df = transform(self._read_paths(paths))
        if not paths:
            self._apply(transformed_df)
            return
        staging_dir = (self.folder / _PENDING_DIR).write_once(
            f"rows-{uuid.uuid4().hex}", transformed_df.write
        )
        self._apply(self._read_saved(staging_dir))
        (staging_dir / _APPLIED_MARKER).touch()
        staging_dir.discard()

    def recover(self) -> None:
        """Replay any rewrite that an earlier run staged but did not complete."""
        pending_dir = self.folder / _PENDING_DIR
        for name in pending_dir.names("rows-"):
            if not (pending_dir / name / _APPLIED_MARKER).exists():
                self._apply(self._read_saved(pending_dir / name))
                (pending_dir / name / _APPLIED_MARKER).touch()

    def _existing(self, subfolders: Iterable[str]) -> list[str]:
        return [
            folder.path
            for name in subfolders
            if (folder := self.folder / name).exists()
        ]

    def _read_paths(self, paths: Sequence[str]) -> DataFrame:
        spark = self.folder.spark
        if not paths:
            return create_empty_df(spark, self.schema)
        return (
            spark.read.schema(self.schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )

    def _read_saved(self, folder: Folder) -> DataFrame:
        return self.folder.spark.read.schema(self.schema).parquet(folder.path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return create_partition_writer(
            df.select(*self.schema.names), self.partition_by, self.order
        )

    def _apply(self, df: DataFrame) -> None:
        with_partition_overwrite(
            self._writer(df), self.folder, self.partition_by[0]
        ).parquet(self.folder.path)
