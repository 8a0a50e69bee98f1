"""Consumers of the clean topics, such as the dashboard's price board."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickflow import schemas
from wickflow.operators.messages import from_clean_messages
from wickflow.operators.quality import with_bar_time
from wickflow.schemas import DOUBLE, BOOLEAN, LONG, STRING, TIMESTAMP
from wickflow.sources.revisions import MergeRule
from wickflow.sources.tables import open_table
from wickflow.sources.topics import open_topics
from wickflow.streaming.runs import Batch, StreamRun

# Takes a batch of enriched bars and returns any rejected rows. A batch is redelivered after a failure.
Consumer = Callable[[Batch], DataFrame | None]

PRICE_BOARD = schemas.struct(
    topic=STRING,
    symbol=STRING,
    message_id=LONG,
    bar_time=TIMESTAMP,
    price=DOUBLE,
    is_bullish=BOOLEAN,
    bars_seen=LONG,
)


def consume_clean_bars(
    spark: SparkSession,
    run: StreamRun,
    *,
    source: str,
    consumer: Consumer,
    topics: Collection[str] | None = None,
) -> None:
    """Stream bars from the clean topics to ``consumer``, writing rejected rows to the ``quarantine`` side output."""
    quarantine = run.side_output(spark, "quarantine")

    def process_batch(batch: Batch) -> None:
        rejected_df = consumer(batch)
        if rejected_df is not None:
            quarantine.append_once(rejected_df, batch.label)

    messages = open_topics(spark, source).subscribe(
        topics or run.topics.clean.values(), run.batch_limit
    )
    run.each_batch(from_clean_messages(messages), process_batch)


def create_price_board_consumer(spark: SparkSession, target: str) -> Consumer:
    """Create a consumer that upserts each symbol's latest price. A late bar never overwrites a newer price."""
    table = open_table(spark, target)
    rule = MergeRule(["topic", "symbol"], ["bar_time", "message_id"], ["bars_seen"])
    latest_quote = F.max(F.struct(*rule.order, "price", "is_bullish")).alias("newest")

    def upsert_prices(batch: Batch) -> DataFrame:
        bars = with_bar_time(batch.rows)
        quotes = (
            bars.where(F.isnotnull("bar_time"))
            .groupBy(*rule.key)
            .agg(latest_quote, F.count("*").alias("bars_seen"))
        )
        table.merge(
            quotes.select(*rule.key, "newest.*", "bars_seen"), rule, batch.label
        )
        return bars.where(F.isnull("bar_time")).withColumn(
            "reject_reason", F.lit("bad_time")
        )

    return upsert_prices


def publish_live_prices(
    spark: SparkSession, run: StreamRun, *, source: str, target: str
) -> None:
    """Update the dashboard's price board from the clean topics."""
    consume_clean_bars(
        spark, run, source=source, consumer=create_price_board_consumer(spark, target)
    )
