"""Directory operations and atomic writes on Hadoop-compatible file systems."""

import uuid
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_BATCH_PREFIX = "batch="
# Spark's readers skip names that start with an underscore.
_STAGING_PREFIX = "_draft-"
CLAIMS_DIR = "_claims"


class Folder:
    """A Hadoop path whose file system is resolved from its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        child = object.__new__(Folder)
        # Deriving the handles from the parent takes one JVM call; looking them up again takes ten.
        vars(child).update(
            vars(self),
            path=f"{self.path}/{name}",
            _handle=self._handle.suffix(f"/{name}"),
        )
        return child

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._handle)

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self.exists() and self._files.getFileStatus(self._handle).isFile()

    def names(self, prefix: str) -> list[str]:
        """Return the sorted entry names starting with ``prefix``, or an empty list if the directory is missing."""
        return sorted(status.getPath().getName() for status in self._entries(prefix))

    def holds(self, prefix: str) -> bool:
        """Return whether any entry name in this directory starts with ``prefix``."""
        return len(self._entries(prefix)) > 0

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return (
            self._files.getContentSummary(self._handle).getLength()
            if self.exists()
            else 0
        )

    def make(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._handle)

    def touch(self) -> bool:
        """Create an empty file. Return False if the path already exists."""
        return self._files.createNewFile(self._handle)

    def read_text(self) -> str:
        """Read a small file into a string."""
        with closing(self._files.open(self._handle)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Create a small text file atomically."""
        staging_file = (
            Folder(self.spark, self._handle.getParent().toString())
            / f"{_STAGING_PREFIX}{uuid.uuid4().hex}"
        )
        with closing(self._files.create(staging_file._handle)) as stream:
            stream.write(text.encode())
        staging_file._rename(self)

    def holds_batches(self) -> bool:
        """Return whether this directory has committed or pending :meth:`append_batch` writes."""
        return any(map(self.holds, (CLAIMS_DIR, _STAGING_PREFIX, _BATCH_PREFIX)))

    def append_batch(self, rows: DataFrame, label: str) -> None:
        """Append a batch of rows unless a batch with this label already exists."""
        self.write_once(f"{_BATCH_PREFIX}{label}", rows.write)

    def write_once(self, name: str, writer: DataFrameWriter) -> "WrittenFolder | None":
        """Write Parquet to the subdirectory ``name`` and return it, or return None if it already exists.

        Rows are written to a hidden staging directory that is then renamed, so readers never see partial output.
        Like Spark's own checkpoints, this requires a file system with atomic renames.
        """
        target = self / name
        if target.exists():
            return None
        staging_dir = self / f"{_STAGING_PREFIX}{uuid.uuid4().hex}"
        writer.parquet(staging_dir.path)
        staging_dir._rename(target)
        return WrittenFolder(self.spark, target.path)

    def move_into(self, target: "Folder") -> None:
        """Recursively move this directory's data files into ``target``, preserving relative paths."""
        for name in self.names("[a-z]"):
            source, destination = self / name, target / name
            if destination.exists():
                source.move_into(destination)
            else:
                source._rename(destination)

    def _rename(self, target: "Folder") -> None:
        if not self._files.rename(self._handle, target._handle):
            raise OSError(f"could not publish {self.path} as {target.path}")

    def _entries(self, prefix: str) -> Sequence:
        return self._files.globStatus((self / f"{prefix}*")._handle) or []


class WrittenFolder(Folder):
    """A directory created by the current run. A run may only delete directories it created."""

    def discard(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._handle, True)
