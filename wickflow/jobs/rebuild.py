"""Full pipeline replay, from raw feed frames to the bar and signal tables."""

from pyspark.sql import SparkSession

from wickflow import schemas
from wickflow.operators import quality
from wickflow.operators.detectors import BUILT_IN_DETECTORS
from wickflow.operators.messages import from_clean_messages
from wickflow.operators.series import Series
from wickflow.operators.signals import SIGNAL_SOURCE_COLUMNS, reach, score, signal_rows
from wickflow.sources.tables import open_table
from wickflow.sources.topics import FolderTopics
from wickflow.streaming.ingest import ingest_feeds
from wickflow.streaming.process import process_raw
from wickflow.streaming.runs import StreamRun
from wickflow.workspace import Scratch

REBUILT_SIGNALS = schemas.struct(**schemas.SIGNAL_FIELDS, close=schemas.DOUBLE)


def rebuild(
    spark: SparkSession,
    run: StreamRun,
    *,
    stock_source: str,
    crypto_source: str,
    bar_table: str,
    signal_table: str,
) -> None:
    """Run ingestion, processing and scoring in sequence, connected by topics under ``run.home``.

    The first two stages resume from their checkpoints. The last scores the final version of every
    bar in time order and replaces the table's rows, so reruns are idempotent. Each stage writes its
    rejected records to ``<home>/<stage>/quarantine``.
    """
    if run.every_seconds is not None:
        raise ValueError(
            "a rebuild works off what has arrived; it cannot run continuously"
        )
    raw_path = f"{run.home}/raw_topics"
    clean_path = f"{run.home}/clean_topics"
    ingest_feeds(
        spark,
        run.stage("ingest"),
        stock_source=stock_source,
        crypto_source=crypto_source,
        target=raw_path,
    )
    process_raw(
        spark,
        run.stage("process"),
        source=raw_path,
        target=bar_table,
        clean_topics=clean_path,
    )

    published = from_clean_messages(
        FolderTopics(spark, clean_path).read(run.topics.clean.values())
    )
    with Scratch() as scratch:
        validated = scratch.table(quality.validate_bars(published), "clean-bars")
        run.stage("score").side_output(spark, "quarantine").publish(
            quality.filter_rejected(validated)
        )
        series = Series.of(
            quality.filter_accepted(validated),
            ["market", "symbol"],
            "bar_time",
            before=reach(BUILT_IN_DETECTORS),
            version=["source_id", "item_index"],
        )
        signals = signal_rows(
            score(series).frame(), carry=[*SIGNAL_SOURCE_COLUMNS, "close"]
        )
        open_table(spark, signal_table).load(signals, ["market", *schemas.SIGNAL_KEY])
