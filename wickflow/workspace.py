"""Scratch storage that is shared by all executors and survives executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wickflow.session import session_settings
from wickflow.sources.files import WrittenFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Upstream shuffle files are no longer needed once a table has been materialized.
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@functools.cache
def _create_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="wickflow-")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _create_local_temp_dir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` to a scratch table, which is retained because a lazy result will read it later."""
    return Scratch().table(rows, purpose)


class Scratch:
    """Manages a step's intermediate tables. As a context manager, it deletes the tables it created on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, WrittenFolder] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.free(*self._folders)

    def table(self, rows: DataFrame, purpose: str) -> DataFrame:
        """Write ``rows`` to the checkpoint directory and return the stored table, truncating its lineage."""
        spark = rows.sparkSession
        path = new_scratch_path(spark, purpose)
        with session_settings(spark, _SHUFFLE_CLEANUP_CONFIG):
            rows.write.parquet(path)
        table = spark.read.schema(rows.schema).parquet(path)
        self._folders[table] = WrittenFolder(spark, path)
        return table

    def free(self, *tables: DataFrame) -> None:
        """Delete scratch tables early, ignoring any that this instance does not manage."""
        for table in tables:
            if table in self._folders:
                self._folders.pop(table).discard()

    def keep(self, table: DataFrame) -> DataFrame:
        """Exclude ``table`` from cleanup and return it."""
        self._folders.pop(table, None)
        return table


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is preserved, so partitions can be recomputed after executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
