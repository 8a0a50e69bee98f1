"""Streaming job execution: checkpoints, triggers, side outputs and keyed state."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from wickflow.operators.messages import TopicNames
from wickflow.operators.skew import lookup_join
from wickflow.session import session_settings
from wickflow.sources.bar_store import stream_history
from wickflow.sources.files import Folder
from wickflow.sources.inputs import repartition_for_decoding
from wickflow.sources.revisions import REVISION_COLUMN, MergeRule, RevisionLog
from wickflow.sources.tables import Table, open_table
from wickflow.sources.topics import open_topics
from wickflow.workspace import cached

# Up to this many keys are pushed down as an IN filter, which lets the scan skip most state rows.
_MAX_FILTER_KEYS = 10
# Decoded batches are cached too briefly to justify the cost of choosing a compression scheme per column.
_UNCOMPRESSED_CACHE_CONFIG = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}


@dataclass(frozen=True)
class Batch:
    """A micro-batch. Its ``label`` is an idempotency key, unique per batch and stable across retries."""

    rows: DataFrame
    number: int
    label: str


@dataclass(frozen=True)
class StreamRun:
    """Settings for a streaming job. Restarting with the same ``home`` resumes from its checkpoint.

    ``home`` is a shared directory for the checkpoint and side outputs such as ``quarantine``.
    If ``every_seconds`` is set, the job triggers at that interval until interrupted; otherwise it
    processes the available data and returns. ``batch_limit`` caps the files or Kafka offsets per batch.
    """

    home: str
    every_seconds: float | None = None
    batch_limit: int | None = None
    topics: TopicNames = TopicNames()

    @property
    def checkpoint(self) -> str:
        """Spark's checkpoint location."""
        return f"{self.home}/checkpoint"

    def stage(self, name: str) -> "StreamRun":
        """Return a copy of these settings for a stage in the ``name`` subdirectory of ``home``."""
        return replace(self, home=f"{self.home}/{name}")

    def side_output(self, spark: SparkSession, name: str) -> Table:
        """Open a side output table under ``home``."""
        return open_table(spark, f"{self.home}/{name}")

    def raw_messages(self, spark: SparkSession, source: str) -> DataFrame:
        """Stream the raw topics at ``source``, starting from the earliest message."""
        return open_topics(spark, source).subscribe_raw(self.topics, self.batch_limit)

    def bars(self, spark: SparkSession, source: str) -> DataFrame:
        """Stream bars from a location supported by ``sources.bar_store.stream_history``."""
        return stream_history(spark, source, self.batch_limit, self.topics)

    def stop_stages(self, spark: SparkSession) -> None:
        """Stop the active queries of all stages under ``home``."""
        for query in spark.streams.active:
            if (query.name or "").startswith(f"{self.home}/"):
                query.stop()

    def execute(self, writer: DataStreamWriter) -> None:
        """Start a query and wait for it to terminate, propagating any failure."""
        if self.every_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.every_seconds} seconds")
        query = (
            writer.queryName(self.home)
            .option("checkpointLocation", self.checkpoint)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[Batch], None],
        *,
        decode: Callable[[DataFrame], DataFrame] | None = None,
        output_mode: str = "append",
        cache: bool = True,
    ) -> None:
        """Call ``handler`` on each micro-batch, first applying the optional ``decode`` across all cores.

        Set ``cache`` to avoid recomputing a batch that is read more than once.
        """

        def on_batch(df: DataFrame, batch_id: int) -> None:
            query_id = df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            if query_id is None:
                raise RuntimeError(
                    "batches cannot be labelled unless PYSPARK_PIN_THREAD is left on"
                )
            df, settings = (
                (decode(repartition_for_decoding(df)), _UNCOMPRESSED_CACHE_CONFIG)
                if decode
                else (df, {})
            )
            with session_settings(df.sparkSession, settings), (
                cached(df) if cache else nullcontext()
            ):
                handler(Batch(df, batch_id, f"{query_id}-{batch_id}"))

        self.execute(stream.writeStream.outputMode(output_mode).foreachBatch(on_batch))


class KeyedStateStore:
    """Keyed state persisted across micro-batches, such as each symbol's last 20 bars.

    Prepending state to a micro-batch lets it use the batch operators, which spread a hot symbol
    across many tasks; per-key state functions would send it to a single task. Each batch shuffles
    and writes only the state for its own keys, and a retried batch starts from the same state.
    """

    def __init__(
        self, spark: SparkSession, run: StreamRun, schema: StructType, rule: MergeRule
    ):
        self._schema, self._rule = schema, rule
        self._revisions = RevisionLog(Folder(spark, run.home) / "carried")

    def all_versions(self, batch: Batch) -> DataFrame:
        """Return state from previous batches, including superseded rows, for aggregates such as the latest timestamp."""
        return self._revisions.read(self._schema, without=batch.label)

    @contextmanager
    def before(
        self, batch: Batch, keys_df: DataFrame, expired: Column | None = None
    ) -> Iterator[DataFrame]:
        """Yield the state for ``keys_df``, whose first column must be a string. Compaction evicts ``expired`` rows."""
        last_label = self._revisions.last_label()
        if last_label is None:
            yield self.all_versions(batch).drop(REVISION_COLUMN)
            return
        if last_label.rpartition("-")[0] != batch.label.rpartition("-")[0]:
            raise ValueError(
                "the job's home is ahead of its checkpoint; use a new home to replay from the start"
            )
        if last_label != batch.label and self._revisions.are_many():
            state_df = self._rule.resolve(self.all_versions(batch))
            state_df = (
                state_df
                if expired is None
                else state_df.where(~expired.eqNullSafe(True))
            )
            self._revisions.summarise(state_df.sortWithinPartitions(*keys_df.columns))
        versions_df = self.all_versions(batch)
        key_column = keys_df.columns[0]
        if (
            len(
                key_sample := keys_df.select(key_column)
                .distinct()
                .take(_MAX_FILTER_KEYS + 1)
            )
            <= _MAX_FILTER_KEYS
        ):
            versions_df = versions_df.where(
                F.col(key_column).isin([row[key_column] for row in key_sample])
            )
        if len(key_sample) > _MAX_FILTER_KEYS or len(keys_df.columns) > 1:
            versions_df = lookup_join(
                versions_df,
                keys_df.distinct(),
                keys_df.columns,
                "semi",
                spread_by=self._schema.names,
            )
        with cached(
            self._rule.resolve(versions_df).select(*self._schema.names)
        ) as state_df:
            yield state_df

    def leave(self, batch: Batch, df: DataFrame) -> DataFrame:
        """Replace the state for the keys in ``df`` and return the persisted rows."""
        return self._revisions.append(df.to(self._schema), batch.label)


def get_pending_table_location(location: str) -> str:
    """Return the location of the companion table for a target's rows that are not yet finalized."""
    return f"{location.rstrip('/')}_open"
