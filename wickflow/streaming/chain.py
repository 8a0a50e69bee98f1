"""Run the ingestion, processing and scoring stages as a single job."""

from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from functools import partial

from pyspark.sql import SparkSession

from wickflow.sources.bar_store import CLEAN_TOPICS_PREFIX
from wickflow.sources.topics import open_topics
from wickflow.streaming.ingest import ingest_feeds
from wickflow.streaming.process import process_raw
from wickflow.streaming.runs import StreamRun
from wickflow.streaming.scoring import score_signals


def run_chain(
    spark: SparkSession,
    run: StreamRun,
    *,
    raw_topics: str,
    clean_topics: str,
    bar_table: str,
    signal_table: str,
    stock_source: str | None = None,
    crypto_source: str | None = None,
    archive: str | None = None,
) -> None:
    """Stream feed frames through the raw and clean topics into the bar and signal tables.

    Other messages published to the raw topics, such as a backfill, are also stored and scored.
    Each stage keeps its checkpoint and quarantine in ``<home>/<stage>``. When the job runs continuously,
    the stages run concurrently, and all shut down as soon as one stops or fails.
    """
    feeds = dict(stock_source=stock_source, crypto_source=crypto_source)
    outputs = dict(target=bar_table, clean_topics=clean_topics, archive=archive)
    clean_bars_source = CLEAN_TOPICS_PREFIX + clean_topics
    stages = [
        partial(ingest_feeds, spark, run.stage("ingest"), **feeds, target=raw_topics),
        partial(process_raw, spark, run.stage("process"), source=raw_topics, **outputs),
        partial(
            score_signals,
            spark,
            run.stage("score"),
            source=clean_bars_source,
            target=signal_table,
            per_market=True,
        ),
    ]
    for location in (raw_topics, clean_topics):
        open_topics(spark, location).prepare()
    if run.every_seconds is None:
        for stage in stages:
            stage()
        return

    with ThreadPoolExecutor(len(stages)) as pool:
        futures = [pool.submit(stage) for stage in stages]
        try:
            wait(futures, return_when=FIRST_COMPLETED)
        finally:
            # A stage may still be starting, so a single stop request is not always enough.
            while wait(futures, timeout=0.2).not_done:
                run.stop_stages(spark)
    for future in futures:
        future.result()
