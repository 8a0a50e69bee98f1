"""Ingest feed frames from the landing zone into the raw topics."""

import functools
import logging
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickflow import schemas
from wickflow.functions.times import FIXED_SESSION_ZONE
from wickflow.operators import frames, quality
from wickflow.operators.messages import to_raw_messages
from wickflow.operators.skew import lookup_join
from wickflow.operators.watchlists import subscribed_symbols
from wickflow.sources.inputs import stream_files
from wickflow.sources.revisions import MergeRule
from wickflow.sources.tables import open_table
from wickflow.sources.topics import open_topics
from wickflow.streaming.runs import Batch, StreamRun
from wickflow.workspace import Scratch

log = logging.getLogger(__name__)

CANDLE_KEY = ("symbol", "bar_interval", "bar_time")
CANDLE_TABLE = schemas.struct(
    symbol=schemas.STRING,
    bar_interval=schemas.STRING,
    bar_time=schemas.TIMESTAMP,
    frame_id=schemas.LONG,
    **schemas.double_fields(*schemas.OHLCV),
    trades=schemas.LONG,
    closed=schemas.BOOLEAN,
    update_count=schemas.LONG,
)


def _stream_frames(
    spark: SparkSession, run: StreamRun, sources: Mapping[str, str]
) -> DataFrame:
    """Union the frames of all feeds into one stream, with a ``feed`` column identifying the source."""
    streams = (
        stream_files(spark, path, schemas.FRAMES, run.batch_limit).withColumn(
            "feed", F.lit(feed)
        )
        for feed, path in sources.items()
    )
    return functools.reduce(DataFrame.unionByName, streams)


def ingest_feeds(
    spark: SparkSession,
    run: StreamRun,
    *,
    target: str,
    stock_source: str | None = None,
    crypto_source: str | None = None,
    watchlists: str | None = None,
    emit_open: bool = False,
    market_hours: bool = False,
    session_zone: str = FIXED_SESSION_ZONE,
) -> Counter:
    """Decode the frames of one or both feeds and publish their bars to the raw topics.

    If a ``watchlists`` table is given, only its symbols are published. If ``market_hours`` is set, stock
    bars are limited to those starting in regular trading hours in the ``session_zone`` time zone.
    Undecodable frames and items go to the ``quarantine`` side output. Returns the number of bars this
    run published per feed.
    """
    sources = {
        feed: path
        for feed, path in (("stock", stock_source), ("crypto", crypto_source))
        if path
    }
    if not sources:
        raise ValueError("name the frames of at least one feed")
    topics = open_topics(spark, target)
    quarantine = run.side_output(spark, "quarantine")
    published_counts = Counter()

    def publish_batch(batch: Batch) -> None:
        bars = frames.decoded_bars(batch.rows, emit_open=emit_open)
        if symbols_df is not None:
            bars = lookup_join(
                bars, symbols_df, ["symbol"], "semi", spread_by=["frame_id"]
            )
        renamed_df = bars.withColumnsRenamed(
            {"frame_id": "source_id", "received_at": "broker_time"}
        )
        topics.publish(to_raw_messages(renamed_df, "live", run.topics), batch.label)
        quarantine.append_once(frames.rejected_frames(batch.rows), batch.label)
        published_counts.update(dict(bars.groupBy("market").count().collect()))
        log.info(
            "bars published up to batch %d: %s", batch.number, dict(published_counts)
        )

    def decode_frames(raw_df: DataFrame) -> DataFrame:
        decoded_df = frames.decode_feeds(
            {feed: raw_df.where(F.col("feed") == feed) for feed in sources}
        )
        return (
            frames.filter_market_hours(decoded_df, session_zone)
            if market_hours
            else decoded_df
        )

    with Scratch() as scratch:
        symbols_df = (
            scratch.table(_read_subscribed_symbols(spark, watchlists), "subscription")
            if watchlists
            else None
        )
        run.each_batch(
            _stream_frames(spark, run, sources), publish_batch, decode=decode_frames
        )
    return published_counts


def _read_subscribed_symbols(spark: SparkSession, watchlists: str) -> DataFrame:
    symbols_df = subscribed_symbols(
        open_table(spark, watchlists).read(schemas.struct(symbol=schemas.STRING))
    )
    if symbols_df.isEmpty():
        raise ValueError("the watchlists name no symbol")
    return symbols_df


def track_open_candles(
    spark: SparkSession, run: StreamRun, *, source: str, target: str
) -> None:
    """Upsert the latest version of each crypto candle, open or closed, and count its updates.

    Closed versions take precedence over open ones; ties are broken by highest trade count, then latest
    frame. Late updates are never dropped. Undecodable frames go to the ``quarantine`` side output.
    """
    table = open_table(spark, target)
    quarantine = run.side_output(spark, "quarantine")
    rule = MergeRule(
        CANDLE_KEY, order=["closed", "trades", "frame_id"], totals=["update_count"]
    )
    latest_version = F.max(F.struct(*rule.order, *schemas.OHLCV)).alias("best")

    def upsert_candles(batch: Batch) -> None:
        updates = quality.with_bar_time(frames.decoded_bars(batch.rows, emit_open=True))
        candles = updates.groupBy(*CANDLE_KEY).agg(
            latest_version, F.count("*").alias("update_count")
        )
        table.merge(
            candles.select(*CANDLE_KEY, "best.*", "update_count"), rule, batch.label
        )
        quarantine.append_once(frames.rejected_frames(batch.rows), batch.label)

    raw_df = stream_files(spark, source, schemas.FRAMES, run.batch_limit)
    run.each_batch(raw_df, upsert_candles, decode=frames.decode_crypto_frames)
