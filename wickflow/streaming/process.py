"""Streaming jobs that write validated, enriched bars from the raw topics to the bar table, clean topics and archive."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickflow import schemas
from wickflow.operators import messages, quality
from wickflow.operators.bars import as_history
from wickflow.operators.relational import last_n_per_group
from wickflow.sources.archive import Archive
from wickflow.sources.revisions import MergeRule
from wickflow.sources.tables import open_table
from wickflow.sources.topics import FolderTopics, Topics, open_topics
from wickflow.streaming.runs import Batch, StreamRun

log = logging.getLogger(__name__)

MARKET_COUNTS = schemas.struct(market=schemas.STRING, bar_count=schemas.LONG)
_MAX_MARKETS_LOGGED = 10


def _open_clean_topics(spark: SparkSession, location: str, source: str) -> Topics:
    topics = open_topics(spark, location)
    if isinstance(topics, FolderTopics) and location.rstrip("/") == source.rstrip("/"):
        raise ValueError("raw and clean topics need separate folders")
    return topics


def _to_bar_table_rows(raw: DataFrame) -> DataFrame:
    return messages.bar_table_rows(messages.screen_messages(raw))


def process_raw(
    spark: SparkSession,
    run: StreamRun,
    *,
    source: str,
    target: str,
    clean_topics: str,
    archive: str | None = None
) -> None:
    """Parse, validate and enrich raw messages for the bar table ``target``, the clean topics and an optional ``archive``.

    Messages are parsed once for all sinks, and the job fails if any write fails. The side outputs
    are ``quarantine`` for rejected messages and ``market_counts`` for running totals per market.
    """
    table = open_table(spark, target)
    topics = _open_clean_topics(spark, clean_topics, source)
    quarantine_table = run.side_output(spark, "quarantine")
    counts_table = run.side_output(spark, "market_counts")

    def process_batch(batch: Batch) -> None:
        bars_df = messages.bar_table_rows(batch.rows)
        table.append_by_day(bars_df, batch.label)
        if archive:
            Archive(spark, archive).append_once(as_history(bars_df), batch.label)
        topics.forward(
            messages.to_clean_messages(quality.enrich(batch.rows), run.topics),
            batch.label,
        )
        quarantine_table.append_once(
            messages.rejected_messages(batch.rows), batch.label
        )
        counts_df = (
            batch.rows.where(F.isnotnull("symbol"))
            .groupBy("market")
            .agg(F.count("*").alias("bar_count"))
        )
        counts_table.merge(
            counts_df, MergeRule(["market"], totals=["bar_count"]), batch.label
        )
        if log.isEnabledFor(logging.INFO):
            top_counts = dict(
                counts_table.read(MARKET_COUNTS)
                .orderBy(F.desc("bar_count"))
                .take(_MAX_MARKETS_LOGGED)
            )
            log.info(
                "bars parsed up to batch %d, by market: %s", batch.number, top_counts
            )

    run.each_batch(
        run.raw_messages(spark, source), process_batch, decode=messages.screen_messages
    )


def publish_clean(
    spark: SparkSession, run: StreamRun, *, source: str, target: str
) -> None:
    """Enrich valid bars from the raw topics and publish them to their market's clean topic."""
    topics = _open_clean_topics(spark, target, source)

    def publish_batch(batch: Batch) -> None:
        topics.forward(
            messages.to_clean_messages(quality.enrich(batch.rows), run.topics),
            batch.label,
        )

    run.each_batch(
        run.raw_messages(spark, source),
        publish_batch,
        decode=messages.parse_bars,
        cache=False,
    )


def archive_bars(
    spark: SparkSession, run: StreamRun, *, source: str, target: str
) -> None:
    """Append valid bars from the raw topics to the archive, partitioned by event date."""
    archive = Archive(spark, target)

    def archive_batch(batch: Batch) -> None:
        archive.append_once(as_history(batch.rows), batch.label)

    run.each_batch(
        run.raw_messages(spark, source),
        archive_batch,
        decode=_to_bar_table_rows,
        cache=False,
    )


def upsert_bars(
    spark: SparkSession, run: StreamRun, *, source: str, target: str
) -> None:
    """Upsert the latest valid message for each symbol and bar time into a bar table.

    The result is independent of batch order, so resends, retries and replays are idempotent.
    """
    table = open_table(spark, target)
    rule = MergeRule(schemas.BAR_KEY, open_topics(spark, source).arrival_order)

    def upsert_batch(batch: Batch) -> None:
        table.merge(
            last_n_per_group(batch.rows, rule.key, *rule.order), rule, batch.label
        )

    run.each_batch(
        run.raw_messages(spark, source),
        upsert_batch,
        decode=_to_bar_table_rows,
        cache=False,
    )
