"""Versioned full snapshots of a small table."""

from collections import deque

from pyspark.sql import DataFrame

from wickflow.sources.files import Folder, WrittenFolder

_VERSION_PREFIX = "version="
# Retain enough versions for in-flight reads of an older snapshot to finish.
_RETAINED_VERSIONS = 3


class SnapshotStore:
    """Snapshots stored in ``version=<n>`` subfolders. Retention only deletes old versions written by this instance."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._written: deque[WrittenFolder] = deque()

    def latest(self) -> Folder | None:
        """Return the folder of the latest snapshot, if any."""
        versions = self._versions()
        return self._folder / f"{_VERSION_PREFIX}{max(versions)}" if versions else None

    def write(self, df: DataFrame) -> None:
        """Write ``df`` as the next snapshot version."""
        if snapshot_dir := self._folder.write_once(
            f"{_VERSION_PREFIX}{max(self._versions(), default=-1) + 1}", df.write
        ):
            self._written.append(snapshot_dir)
        if len(self._written) > _RETAINED_VERSIONS:
            self._written.popleft().discard()

    def _versions(self) -> list[int]:
        return [
            int(name.removeprefix(_VERSION_PREFIX))
            for name in self._folder.names(_VERSION_PREFIX)
        ]
