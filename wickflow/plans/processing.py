"""Queries for parsing, validating and processing messages from the raw topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickflow.jobs.bar_table import dedupe_archive
from wickflow.operators import audits, message_checks, messages, quality
from wickflow.plans.scratch import run_to_completion, read_with_pending_rows
from wickflow.schemas import (
    BAR_KEY,
    BAR_TABLE,
    ENRICHED_BAR_FIELDS,
    LONG,
    LINEAGE_FIELDS,
    STRING,
    RAW_BAR_FIELDS,
    struct,
)
from wickflow.sources.archive import Archive
from wickflow.sources.inputs import get_input_path, read_input, spread
from wickflow.sources.tables import open_table
from wickflow.sources.topics import FolderTopics
from wickflow.streaming import consumers, monitors, process
from wickflow.streaming.runs import StreamRun
from wickflow.workspace import new_scratch_path


def _read_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_input(spark, data_dir, "raw_messages"))


def parse_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw messages that contain a symbol, without validating them."""
    bars = messages.parse_bars(_read_raw_messages(spark, data_dir))
    return bars.select("message_id", "topic", "broker_time", *RAW_BAR_FIELDS)


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw messages rejected from the bar table, with the first validation rule each fails."""
    validated = messages.screen_messages(_read_raw_messages(spark, data_dir))
    return quality.filter_rejected(validated).select(
        "message_id", "topic", "reject_reason", "payload"
    )


def check_message_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw message's first structure, type or price consistency violation."""
    return message_checks.check_contract(_read_raw_messages(spark, data_dir))


def conform_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce raw messages to typed records, dropping those that cannot be converted."""
    return message_checks.conform(_read_raw_messages(spark, data_dir))


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and JSON types observed in producer payloads."""
    return message_checks.schema_drift(_read_raw_messages(spark, data_dir))


def routing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean bars by destination topic and source market."""
    return messages.routing_counts(_read_raw_messages(spark, data_dir))


def lost_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from the raw topics."""
    return audits.missing_offset_ranges(read_input(spark, data_dir, "raw_messages"))


def heavy_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for at least 1% of a raw topic's messages."""
    return audits.hot_message_keys(read_input(spark, data_dir, "raw_messages"))


def process_raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main processing job on the raw topics and return the resulting bar table."""
    source = get_input_path(data_dir, "raw_messages")
    topics_path = new_scratch_path(spark, "clean-topics")
    target = run_to_completion(
        spark, process.process_raw, source, clean_topics=topics_path
    )
    return (
        open_table(spark, target)
        .read(BAR_TABLE)
        .select("message_id", *ENRICHED_BAR_FIELDS)
    )


def process_and_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job with archiving, deduplicate the archive and report each raw message's destinations."""
    run = StreamRun(new_scratch_path(spark, "process"))
    paths = {
        name: f"{run.home}/{name}" for name in ("target", "clean_topics", "archive")
    }
    process.process_raw(
        spark, run, source=get_input_path(data_dir, "raw_messages"), **paths
    )
    dedupe_archive(spark, target=paths["archive"])

    stored = (
        open_table(spark, paths["target"])
        .read(BAR_TABLE)
        .select("message_id", *BAR_KEY)
    )
    rejected = run.side_output(spark, "quarantine").read(
        struct(message_id=LONG, reject_reason=STRING)
    )
    routed = (
        FolderTopics(spark, paths["clean_topics"])
        .read()
        .selectExpr("message_id", "topic AS clean_topic")
    )
    archived = (
        Archive(spark, paths["archive"])
        .read()
        .selectExpr(
            "bar_id AS message_id",
            "nullif(market, '') AS archive_market",
            "make_date(year, month, day) AS archive_date",
        )
    )
    outcomes = stored.unionByName(rejected, allowMissingColumns=True)
    return routed.join(outcomes, "message_id", "right").join(
        archived, "message_id", "left"
    )


def publish_clean_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish enriched bars to the clean topics and return them as a consumer would decode them."""
    topics_path = run_to_completion(
        spark, process.publish_clean, get_input_path(data_dir, "raw_messages")
    )
    return messages.from_clean_messages(FolderTopics(spark, topics_path).read()).drop(
        *LINEAGE_FIELDS
    )


def archive_bar_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the clean bar stream and return per-partition statistics. An empty market is treated as null."""
    archive = Archive(
        spark,
        run_to_completion(
            spark, process.archive_bars, get_input_path(data_dir, "raw_messages")
        ),
    )
    market = F.nullif("market", F.lit("")).alias("market")
    return (
        archive.read()
        .groupBy(market, "year", "month", "day")
        .agg(
            F.count("*").alias("bar_count"),
            F.count_distinct("symbol").alias("symbol_count"),
            F.count_if("is_bullish").alias("bullish_count"),
            F.min("bar_time").alias("first_time"),
            F.max("bar_time").alias("last_time"),
        )
    )


def stream_upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bars from the raw topics and return the bar table, with one row per symbol and time."""
    target = run_to_completion(
        spark, process.upsert_bars, get_input_path(data_dir, "raw_messages")
    )
    columns = dict.fromkeys((*BAR_KEY, "market", "message_id", *ENRICHED_BAR_FIELDS))
    return open_table(spark, target).read(BAR_TABLE).select(*columns)


def stream_market_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final running count of parsed bars per market."""
    target = run_to_completion(
        spark, monitors.count_markets, get_input_path(data_dir, "raw_messages")
    )
    return open_table(spark, target).read(process.MARKET_COUNTS)


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's sessions of continuous traffic, including those still open."""
    target = run_to_completion(
        spark, monitors.track_feed_sessions, get_input_path(data_dir, "raw_messages")
    )
    return read_with_pending_rows(spark, target, monitors.SESSIONS)


def stream_live_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live price consumer on the clean topics and return the resulting price table."""
    topics_path = run_to_completion(
        spark, process.publish_clean, get_input_path(data_dir, "raw_messages")
    )
    prices_path = run_to_completion(spark, consumers.publish_live_prices, topics_path)
    return open_table(spark, prices_path).read(consumers.PRICE_BOARD)
