"""Queries for ingesting feed frames and reading the published output."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickflow import schemas
from wickflow.jobs import cleaning
from wickflow.jobs.rebuild import REBUILT_SIGNALS, rebuild
from wickflow.operators import frames
from wickflow.operators.messages import from_published_messages
from wickflow.operators.signals import SIGNAL_SOURCE_COLUMNS
from wickflow.plans.scratch import run_to_completion
from wickflow.schemas import INT, LONG, STRING, RAW_BAR_FIELDS
from wickflow.sources.inputs import get_input_path, read_input, spread
from wickflow.sources.tables import open_table
from wickflow.sources.topics import FolderTopics
from wickflow.streaming.chain import run_chain
from wickflow.streaming.ingest import CANDLE_TABLE, ingest_feeds, track_open_candles
from wickflow.streaming.runs import StreamRun
from wickflow.streaming.scoring import SIGNALS_WITH_LINEAGE
from wickflow.workspace import new_scratch_path

log = logging.getLogger(__name__)


def _frame_sources(
    data_dir: str, feeds: tuple[str, ...] = ("stock", "crypto")
) -> dict[str, str]:
    return {
        f"{feed}_source": get_input_path(data_dir, f"{feed}_frames") for feed in feeds
    }


def _run_ingestion(spark: SparkSession, **inputs: str | bool) -> DataFrame:
    run_dir = new_scratch_path(spark, "ingest")
    ingest_feeds(spark, StreamRun(run_dir), target=f"{run_dir}/topics", **inputs)
    published = from_published_messages(FolderTopics(spark, f"{run_dir}/topics").read())
    return published.drop("message_id", "origin").withColumnRenamed(
        "source_id", "frame_id"
    )


def ingest_stock_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stock feed and return the bars published to the raw stock topic."""
    return _run_ingestion(spark, **_frame_sources(data_dir, ("stock",)))


def ingest_market_hours_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stock feed for regular trading hours only and return the published bars."""
    return _run_ingestion(
        spark, **_frame_sources(data_dir, ("stock",)), market_hours=True
    )


def ingest_crypto_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the crypto feed and return the closed bars published to the raw crypto topic."""
    return _run_ingestion(spark, **_frame_sources(data_dir, ("crypto",))).drop(
        "item_index"
    )


def ingest_watched_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both feeds, subscribing only to watchlist symbols, and return the published bars."""
    bars = _run_ingestion(
        spark,
        **_frame_sources(data_dir),
        watchlists=get_input_path(data_dir, "watchlists"),
    )
    return bars.select(
        "topic", "frame_id", "item_index", "message_key", *RAW_BAR_FIELDS
    )


def quarantine_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frames and items from both feeds that fail to decode, with their rejection reasons."""
    target = new_scratch_path(spark, "frame-quarantine")
    cleaning.quarantine_frames(spark, **_frame_sources(data_dir), target=target)
    return open_table(spark, target).read(
        schemas.struct(feed=STRING, frame_id=LONG, item_index=INT, reject_reason=STRING)
    )


def feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily throughput of each feed."""
    raw_frames = {
        feed: spread(read_input(spark, data_dir, f"{feed}_frames"))
        for feed in ("stock", "crypto")
    }
    return frames.feed_counts(frames.decode_feeds(raw_frames))


def stream_open_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best available version of each crypto candle, including those that never closed."""
    target = run_to_completion(
        spark, track_open_candles, get_input_path(data_dir, "crypto_frames")
    )
    return open_table(spark, target).read(CANDLE_TABLE)


def publish_backfill_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the backup feed's bars to the raw topics and return the resulting messages."""
    topics_path = new_scratch_path(spark, "backfill-topics")
    counts = cleaning.publish_backfill(
        spark,
        source=get_input_path(data_dir, "backfill_bars"),
        target=topics_path,
        label="backfill",
    )
    log.info("bars published: %s", counts)
    published = FolderTopics(spark, topics_path).read()
    return published.select(
        F.col("source_id").alias("backfill_id"), "topic", "message_key", "payload"
    )


def rebuild_from_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the signal table by replaying both feeds' frames through the full pipeline."""
    root = new_scratch_path(spark, "rebuild")
    rebuild(
        spark,
        StreamRun(root),
        **_frame_sources(data_dir),
        bar_table=f"{root}/bars",
        signal_table=f"{root}/signals",
    )
    signals = open_table(spark, f"{root}/signals").read(REBUILT_SIGNALS)
    return signals.select(
        *SIGNAL_SOURCE_COLUMNS,
        "close",
        "signal_type",
        "direction",
        "confidence",
        "predicted_price",
    )


def run_live_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full streaming pipeline on both feeds, then on the backfill, and return the signal table."""
    run = StreamRun(new_scratch_path(spark, "chain"))
    paths = {
        name: f"{run.home}/{name}"
        for name in ("raw_topics", "clean_topics", "bar_table", "signal_table")
    }
    run_chain(spark, run, **_frame_sources(data_dir), **paths)
    backfill_path = get_input_path(data_dir, "backfill_bars")
    cleaning.publish_backfill(
        spark, source=backfill_path, target=paths["raw_topics"], label="backfill"
    )
    run_chain(spark, run, **_frame_sources(data_dir), **paths)
    signal_cols = ("signal_type", "direction", "confidence", "predicted_price")
    signals = (
        open_table(spark, paths["signal_table"])
        .read(SIGNALS_WITH_LINEAGE)
        .fillna(0, "item_index")
    )
    return signals.select(
        "market", *schemas.LINEAGE_FIELDS, *schemas.BAR_KEY, "close", *signal_cols
    )
