"""Batch jobs for unvalidated input: backup feed bars and raw feed frames."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from wickflow import schemas
from wickflow.operators import frames, quality
from wickflow.operators.messages import TopicNames, to_raw_messages
from wickflow.schemas import BACKFILL_BARS, FRAMES
from wickflow.sources.inputs import spread
from wickflow.sources.tables import open_table
from wickflow.sources.topics import open_topics

CLEAN_BACKFILL = schemas.struct(backfill_id=schemas.LONG, **schemas.ENRICHED_BAR_FIELDS)


def clean_backfill(spark: SparkSession, *, source: str, target: str) -> None:
    """Write the valid backfill bars, with their candle features, to a new table."""
    enriched = quality.enrich(open_table(spark, source).read(BACKFILL_BARS))
    open_table(spark, target).create(
        quality.with_bar_time(enriched).select(*CLEAN_BACKFILL.names)
    )


def split_backfill(
    spark: SparkSession, *, source: str, target: str, quarantine: str
) -> None:
    """Split backfill rows into two new tables: valid detector input, and rejected rows with a rejection reason."""
    validated = quality.validate_bars(open_table(spark, source).read(BACKFILL_BARS))
    open_table(spark, target).create(quality.filter_accepted(validated))
    open_table(spark, quarantine).create(quality.filter_rejected(validated))


def quarantine_frames(
    spark: SparkSession, *, stock_source: str, crypto_source: str, target: str
) -> None:
    """Write undecodable frames and items from both feeds, with their rejection reason, to a new table."""
    sources = {"stock": stock_source, "crypto": crypto_source}
    frames_by_feed = {
        feed: spread(open_table(spark, source).read(FRAMES))
        for feed, source in sources.items()
    }
    open_table(spark, target).create(
        frames.rejected_frames(frames.decode_feeds(frames_by_feed))
    )


def publish_backfill(
    spark: SparkSession,
    *,
    source: str,
    target: str,
    label: str,
    topics: TopicNames = TopicNames()
) -> dict[str, int]:
    """Publish backfill bars to the raw topics without validation, and return the message count per topic.

    ``label`` identifies this batch; folder-backed topics use it as an idempotency key.
    """
    metadata_cols = {
        "source_id": F.col("backfill_id"),
        "item_index": F.lit(None).cast("int"),
        "broker_time": F.col("fetched_at"),
    }
    messages = to_raw_messages(
        open_table(spark, source).read(BACKFILL_BARS).withColumns(metadata_cols),
        "backup",
        topics,
    )
    open_topics(spark, target).publish(messages, label)
    return dict(messages.groupBy("topic").count().collect())
