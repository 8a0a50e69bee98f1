"""Read bars from any supported source in the history format used by ``operators.bars``."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickflow.operators import quality
from wickflow.operators.bars import as_history
from wickflow.operators.messages import TopicNames, from_clean_messages
from wickflow.operators.series import SUM, Series
from wickflow.schemas import (
    BAR_HISTORY,
    BAR_TABLE,
    CANDLE_FEATURE_FIELDS,
    LINEAGE_FIELDS,
    struct,
)
from wickflow.sources.inputs import stream_files
from wickflow.sources.tables import open_table
from wickflow.sources.topics import KAFKA_SCHEME, open_topics

# These prefixes mark a location as an output of the processing job rather than a stored history.
BAR_TABLE_PREFIX = "table:"
CLEAN_TOPICS_PREFIX = "topics:"

_HISTORY_WITH_LINEAGE = StructType([*BAR_HISTORY, *struct(**LINEAGE_FIELDS)])


def read_history(
    spark: SparkSession,
    location: str,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
) -> DataFrame:
    """Read a stored history, or the bar table for a ``table:`` location, from a directory or database."""
    table = open_table(spark, location.removeprefix(BAR_TABLE_PREFIX))
    if location.startswith(BAR_TABLE_PREFIX):
        return as_history(table.read(BAR_TABLE, first_day, last_day)).drop(
            *LINEAGE_FIELDS
        )
    return table.read(BAR_HISTORY, first_day, last_day)


def stream_history(
    spark: SparkSession,
    location: str,
    batch_limit: int | None = None,
    topic_names: TopicNames = TopicNames(),
) -> DataFrame:
    """Stream history files, or both markets' clean topics for a ``topics:`` location, with lineage if available."""
    if location.startswith(CLEAN_TOPICS_PREFIX):
        topics = open_topics(spark, location.removeprefix(CLEAN_TOPICS_PREFIX))
        bars = from_clean_messages(
            topics.subscribe(topic_names.clean.values(), batch_limit),
            without=CANDLE_FEATURE_FIELDS,
        )
        return as_history(quality.with_bar_time(bars))
    return stream_files(spark, location, _HISTORY_WITH_LINEAGE, batch_limit)


def with_arrival_order(bars: DataFrame, location: str) -> DataFrame:
    """Add an ``arrival`` column that orders each symbol's bars within a micro-batch of :func:`stream_history`."""
    if not location.startswith(CLEAN_TOPICS_PREFIX + KAFKA_SCHEME):
        return bars.withColumn("arrival", F.col("bar_id"))
    # Kafka message IDs are derived from offsets, which are not ordered across partitions.
    return (
        Series.of(bars, ["symbol"], "received_at", ties=["bar_id"])
        .running(arrival=(SUM, F.lit(1)))
        .frame()
    )
