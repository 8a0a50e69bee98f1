"""Test that streaming results are independent of micro-batch boundaries and restarts."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from tests import plain_messages, plain_series
from tests.support import (
    assert_rows_equal,
    make_bar,
    max_row_per_key,
    write_stream_file,
    read_rows,
    collect_rows,
    run_sql,
    write_tables,
)
from wickflow import schemas
from wickflow.jobs.rebuild import REBUILT_SIGNALS, rebuild
from wickflow.operators.messages import from_clean_messages, from_published_messages
from wickflow.plans.ingest import rebuild_from_frames
from wickflow.plans.scratch import read_with_pending_rows
from wickflow.schemas import (
    BAR_HISTORY,
    BAR_TABLE,
    INPUT_TABLES,
    LIVE_SIGNALS,
    LONG,
    LINEAGE_FIELDS,
    STRING,
)
from wickflow.sources import revisions
from wickflow.sources.archive import Archive
from wickflow.sources.inputs import get_input_path
from wickflow.sources.tables import open_table
from wickflow.sources.topics import FolderTopics
from wickflow.streaming import consumers, ingest, monitors, process, scoring, shaping
from wickflow.streaming.runs import StreamRun

NUM_BATCHES = 4


class RestartHarness:
    """Write each edge-case table in four batches, running the job after the first and again after the last.

    The second micro-batch fails once after completing its writes, which forces it to be replayed.
    Revisions are summarised before the last batch, as they would be in a long-running job.
    """

    def __init__(self, spark, data_dir, folder, monkeypatch):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder
        self.run = StreamRun(f"{folder}/home", batch_limit=1)
        self.target = f"{folder}/target"
        self.failed_homes = set()
        original_each_batch = StreamRun.each_batch

        def each_batch_with_failure(run, stream, handler, **options):
            def handle_then_fail_once(batch):
                handler(batch)
                if batch.number == 1 and run.home not in self.failed_homes:
                    self.failed_homes.add(run.home)
                    raise RuntimeError("simulated failure")

            original_each_batch(run, stream, handle_then_fail_once, **options)

        monkeypatch.setattr(StreamRun, "each_batch", each_batch_with_failure)
        monkeypatch.setattr(revisions, "_REVISIONS_PER_SUMMARY", NUM_BATCHES - 2)

    def __call__(self, job, tables, **options):
        options = options or {"target": self.target}
        for batch_indices in ([0], range(1, NUM_BATCHES)):
            for option_name, table in tables.items():
                rows = self.rows(table)
                for i in batch_indices:
                    batch_rows = rows[
                        len(rows)
                        * i
                        // NUM_BATCHES : len(rows)
                        * (i + 1)
                        // NUM_BATCHES
                    ]
                    options[option_name] = write_stream_file(
                        self.folder / table, batch_rows, INPUT_TABLES[table]
                    )
            self._until_done(job, options)

    def _until_done(self, job, options):
        previous_failure_count = len(self.failed_homes)
        try:
            job(self.spark, self.run, **options)
        except StreamingQueryException:
            if len(self.failed_homes) == previous_failure_count:
                raise
            self._until_done(job, options)

    def rows(self, table):
        return read_rows(self.data_dir, table)

    def result(self, schema):
        return open_table(self.spark, self.target).read(schema)

    def side_output(self, name, **columns):
        return collect_rows(
            self.run.side_output(self.spark, name).read(schemas.struct(**columns))
        )


@pytest.fixture
def replay(spark, odd_dir, tmp_path, monkeypatch):
    return RestartHarness(spark, odd_dir, tmp_path, monkeypatch)


BAR_SOURCES = {"source": "bar_history"}
MESSAGE_SOURCES = {"source": "raw_messages"}
FRAME_SOURCES = {"stock_source": "stock_frames", "crypto_source": "crypto_frames"}


def test_ingest(spark, replay):
    replay(ingest.ingest_feeds, FRAME_SOURCES, target=replay.target, emit_open=True)
    stocks, crypto = (
        plain_messages.decode_frames(feed, replay.rows(f"{feed}_frames"))
        for feed in ("stock", "crypto")
    )
    messages = FolderTopics(spark, replay.target).read()
    published = from_published_messages(messages).drop("message_id", "origin")
    published = published.withColumnRenamed("source_id", "frame_id")
    assert_rows_equal(published, stocks[0] + crypto[0], "topic frame_id item_index")
    rejects = replay.side_output(
        "quarantine",
        feed=STRING,
        frame_id=LONG,
        item_index=schemas.INT,
        reject_reason=STRING,
    )
    assert_rows_equal(rejects, stocks[1] + crypto[1], "feed frame_id item_index")


def test_open_candles(replay):
    replay(ingest.track_open_candles, {"source": "crypto_frames"})
    expected = plain_messages.open_candles(replay.rows("crypto_frames"))
    assert_rows_equal(
        replay.result(ingest.CANDLE_TABLE), expected, "symbol bar_interval bar_time"
    )
    rejects = replay.side_output("quarantine", frame_id=LONG, reject_reason=STRING)
    assert_rows_equal(
        rejects,
        plain_messages.decode_frames("crypto", replay.rows("crypto_frames"))[1],
        "frame_id",
    )


def test_processing_writes_each_output_exactly_once(spark, replay):
    replay(
        process.process_raw,
        MESSAGE_SOURCES,
        target=replay.target,
        clean_topics=f"{replay.folder}/clean",
    )
    messages = replay.rows("raw_messages")
    parsed_bars = plain_messages.parse_messages(messages)
    expected_bars = plain_messages.expected_stored_bars(messages)
    assert_rows_equal(
        replay.result(BAR_TABLE).drop(*LINEAGE_FIELDS), expected_bars, "message_id"
    )
    clean_bars = from_clean_messages(
        FolderTopics(spark, f"{replay.folder}/clean").read()
    )
    assert_rows_equal(
        clean_bars.select("message_id", "topic", "close"),
        plain_messages.enrich(parsed_bars),
        "message_id",
    )
    assert len(replay.side_output("quarantine", message_id=LONG)) == len(
        messages
    ) - len(expected_bars)
    counts = replay.side_output("market_counts", market=STRING, bar_count=LONG)
    assert {row["market"]: row["bar_count"] for row in counts} == Counter(
        row["market"] for row in parsed_bars
    )


def test_archive(spark, replay):
    replay(process.archive_bars, MESSAGE_SOURCES)
    expected = [
        {**row, "bar_id": row["message_id"]}
        for row in plain_messages.expected_stored_bars(replay.rows("raw_messages"))
    ]
    archive = Archive(spark, replay.target)
    columns = ["bar_id", *schemas.ENRICHED_BAR_FIELDS]
    day = dt.date(2026, 1, 31)
    assert_rows_equal(archive.read().select(columns), expected, "bar_id")
    expected_for_day = [
        row
        for row in expected
        if row["market"] == "stock" and row["bar_time"].date() == day
    ]
    assert_rows_equal(
        archive.read_range("stock", day, day).select(columns),
        expected_for_day,
        "bar_id",
    )
    archive.drop_superseded()
    assert_rows_equal(
        archive.read().select(columns),
        max_row_per_key(expected, "symbol bar_time", "bar_id"),
        "bar_id",
    )


def test_upsert_is_idempotent_when_replayed_from_start(spark, replay):
    replay(process.upsert_bars, MESSAGE_SOURCES)
    first_batch_path = f"{replay.folder}/raw_messages/part-0.parquet"
    process.upsert_bars(
        spark,
        StreamRun(f"{replay.folder}/again"),
        source=first_batch_path,
        target=replay.target,
    )
    expected = max_row_per_key(
        plain_messages.expected_stored_bars(replay.rows("raw_messages")),
        "symbol bar_time",
        "message_id",
    )
    assert_rows_equal(
        replay.result(BAR_TABLE).drop(*LINEAGE_FIELDS), expected, "symbol bar_time"
    )


def test_streaming_signals(replay, routes):
    replay(scoring.score_signals, BAR_SOURCES)
    history = replay.rows("bar_history")
    arrivals = plain_series.deduplicate_arrivals(history)
    assert_rows_equal(
        replay.result(LIVE_SIGNALS),
        plain_series.signals(arrivals, "bar_id"),
        "bar_id signal_type",
    )
    valid_ids = {row["bar_id"] for row in arrivals}
    rejects = replay.side_output("quarantine", bar_id=LONG, reject_reason=STRING)
    invalid_ids = [
        row["bar_id"] for row in rejects if row["reject_reason"] != "replayed"
    ]
    assert sorted(invalid_ids) == [
        row["bar_id"] for row in history if row["bar_id"] not in valid_ids
    ]


def test_alerts(replay, routes):
    replay(scoring.alert_on_anomalies, BAR_SOURCES)
    assert_rows_equal(
        replay.result(scoring.ALERTS),
        run_sql(replay.data_dir, "stream_anomaly_alerts"),
        "symbol bar_time",
    )


def test_indicators_and_late_rows_reconcile_with_input(replay, routes):
    replay(scoring.add_indicators, BAR_SOURCES)
    history = replay.rows("bar_history")
    in_order_bars = plain_series.in_order_arrivals(history)
    valid_ids = {row["bar_id"] for row in plain_series.deduplicate_arrivals(history)}
    assert_rows_equal(
        replay.result(scoring.INDICATORS),
        plain_series.indicators(in_order_bars),
        "symbol bar_time",
        1e-11,
    )
    late_count = sum(
        row["late_copies"] for row in replay.side_output("late", late_copies=LONG)
    )
    assert late_count + len(in_order_bars) == sum(
        row["bar_id"] in valid_ids for row in history
    )


def test_forecasts(replay):
    replay(scoring.forecast_next_close, BAR_SOURCES)
    assert_rows_equal(
        replay.result(scoring.FORECASTS),
        plain_series.forecasts(replay.rows("bar_history")),
        "symbol",
    )


def test_dedupe(replay):
    replay(shaping.dedupe_bars, BAR_SOURCES)
    expected = run_sql(replay.data_dir, "stream_dedupe_bars")
    assert_rows_equal(
        replay.result(BAR_HISTORY).select(*expected[0]), expected, "symbol bar_time"
    )


def test_candles(spark, replay):
    replay(shaping.build_candles, BAR_SOURCES)
    candles = replay.result(shaping.CANDLES)
    assert_rows_equal(
        candles,
        run_sql(replay.data_dir, "stream_resample_bars"),
        "symbol market bucket_start",
    )


def test_market_counts(replay):
    replay(monitors.count_markets, MESSAGE_SOURCES)
    expected = max_row_per_key(
        plain_messages.parse_messages(replay.rows("raw_messages")),
        "market",
        "message_id",
        "bar_count",
    )
    assert_rows_equal(replay.result(process.MARKET_COUNTS), expected, "market")


def test_sessions(spark, replay):
    replay(monitors.track_feed_sessions, MESSAGE_SOURCES)
    sessions = read_with_pending_rows(spark, replay.target, monitors.SESSIONS)
    assert_rows_equal(
        sessions,
        plain_messages.sessions(replay.rows("raw_messages")),
        "topic message_key first_time",
    )


def test_mismatches(replay):
    replay(
        monitors.alert_on_mismatches, {**BAR_SOURCES, "backup_source": "backfill_bars"}
    )
    assert_rows_equal(
        replay.result(monitors.MISMATCHES),
        run_sql(replay.data_dir, "stream_backup_mismatches"),
        "bar_id backfill_id",
    )


def test_price_board(replay):
    def publish_and_consume(spark, run, *, source, target):
        process.publish_clean(
            spark, run.stage("publish"), source=source, target=f"{run.home}/clean"
        )
        consumers.publish_live_prices(
            spark, run.stage("board"), source=f"{run.home}/clean", target=target
        )

    replay(publish_and_consume, MESSAGE_SOURCES)
    board = replay.result(consumers.PRICE_BOARD)
    assert_rows_equal(
        board, plain_messages.price_board(replay.rows("raw_messages")), "topic symbol"
    )


def test_rebuild(spark, replay):
    replay(
        rebuild,
        FRAME_SOURCES,
        bar_table=f"{replay.folder}/bars",
        signal_table=replay.target,
    )
    assert len(replay.failed_homes) == 2
    single_run_signals = rebuild_from_frames(spark, replay.data_dir)
    assert_rows_equal(
        replay.result(REBUILT_SIGNALS).drop("details"),
        single_run_signals,
        "market symbol bar_time signal_type",
    )


def test_ingest_returns_bar_counts_and_rejects_empty_subscription(
    spark, odd_dir, tmp_path
):
    options = dict(
        stock_source=get_input_path(odd_dir, "stock_frames"),
        target=f"{tmp_path}/topics",
    )
    write_tables(
        tmp_path,
        watchlists=[
            dict(entry_id=1, watchlist_id=1, symbol=""),
            dict(entry_id=2, watchlist_id=1),
        ],
    )
    run = StreamRun(f"{tmp_path}/home")
    with pytest.raises(ValueError, match="no symbol"):
        ingest.ingest_feeds(
            spark, run, watchlists=get_input_path(tmp_path, "watchlists"), **options
        )
    bars, _ = plain_messages.decode_frames("stock", read_rows(odd_dir, "stock_frames"))
    assert ingest.ingest_feeds(spark, run, **options) == {"stock": len(bars)}
    assert not ingest.ingest_feeds(spark, run, **options)


def test_processing_propagates_sink_failure(spark, odd_dir, tmp_path):
    (tmp_path / "file").write_text("")
    outputs = dict(target=f"{tmp_path}/bars", clean_topics=f"{tmp_path}/file/clean")
    with pytest.raises(StreamingQueryException):
        process.process_raw(
            spark,
            StreamRun(f"{tmp_path}/home"),
            source=get_input_path(odd_dir, "raw_messages"),
            **outputs,
        )


def test_streaming_jobs_chain_through_topics(spark, odd_dir, tmp_path):
    run = StreamRun(str(tmp_path), batch_limit=1)
    raw_path = f"{tmp_path}/raw"
    clean_path = f"{tmp_path}/clean"
    ingest.ingest_feeds(
        spark,
        run.stage("ingest"),
        stock_source=get_input_path(odd_dir, "stock_frames"),
        target=raw_path,
    )
    process.publish_clean(
        spark, run.stage("process"), source=raw_path, target=clean_path
    )
    scoring.score_signals(
        spark,
        run.stage("score"),
        source=f"topics:{clean_path}",
        target=f"{tmp_path}/signals",
    )

    valid_bars = plain_messages.enrich(
        plain_messages.decode_frames("stock", read_rows(odd_dir, "stock_frames"))[0]
    )
    history = [
        {**row, "bar_id": i, "origin": "live", "source_id": row["frame_id"]}
        for i, row in enumerate(valid_bars)
    ]
    expected = plain_series.signals(
        plain_series.deduplicate_arrivals(history), "bar_id"
    )
    signals = open_table(spark, f"{tmp_path}/signals").read(
        scoring.SIGNALS_WITH_LINEAGE
    )
    assert_rows_equal(
        signals.drop("bar_id"), expected, "source_id item_index signal_type"
    )

    with pytest.raises(ValueError, match="separate folders"):
        process.publish_clean(
            spark, run.stage("loop"), source=raw_path, target=raw_path
        )

    received_counts = []
    for topic in ("clean.stocks", "clean.crypto"):
        options = dict(
            source=clean_path,
            topics=[topic],
            consumer=lambda batch: received_counts.append(batch.rows.count()),
        )
        consumers.consume_clean_bars(spark, run.stage(topic), **options)
    assert received_counts == [len(valid_bars), 0]


def test_downstream_job_reads_upstream_table(spark, odd_dir, tmp_path):
    run = StreamRun(str(tmp_path), batch_limit=1)
    deduped_path = f"{tmp_path}/once"
    enriched_path = f"{tmp_path}/enriched"
    shaping.dedupe_bars(
        spark,
        run.stage("dedupe"),
        source=get_input_path(odd_dir, "bar_history"),
        target=deduped_path,
    )
    scoring.add_indicators(
        spark, run.stage("indicators"), source=deduped_path, target=enriched_path
    )
    expected = plain_series.indicators(
        plain_series.in_order_arrivals(run_sql(odd_dir, "stream_dedupe_bars"))
    )
    assert_rows_equal(
        open_table(spark, enriched_path).read(scoring.INDICATORS),
        expected,
        "symbol bar_time",
    )


def test_out_of_order_arrival_times_cause_no_data_loss_or_duplicates(spark, tmp_path):
    for rows in (
        [make_bar(0)],
        [make_bar(500)],
        [make_bar(0, bar_id=501), make_bar(1, bar_id=502)],
    ):
        source = write_stream_file(tmp_path / "bars", rows, BAR_HISTORY)
    run = StreamRun(str(tmp_path), batch_limit=1)
    shaping.dedupe_bars(
        spark, run.stage("dedupe"), source=source, target=f"{tmp_path}/once"
    )
    deduped_bars = collect_rows(open_table(spark, f"{tmp_path}/once").read(BAR_HISTORY))
    assert sorted(row["bar_id"] for row in deduped_bars) == [0, 500, 502]
    shaping.build_candles(
        spark, run.stage("candles"), source=source, target=f"{tmp_path}/five"
    )
    assert open_table(spark, f"{tmp_path}/five").read(shaping.CANDLES).count() == 2
    assert (
        run.stage("candles").side_output(spark, "late").read(BAR_HISTORY).count() == 2
    )


def test_rejects_existing_state_with_new_checkpoint(spark, tmp_path, monkeypatch):
    for i in range(2):
        source = write_stream_file(tmp_path / "bars", [make_bar(i)], BAR_HISTORY)
    run = StreamRun(f"{tmp_path}/home", batch_limit=1)
    scoring.forecast_next_close(
        spark, run, source=source, target=f"{tmp_path}/forecasts"
    )
    monkeypatch.setattr(StreamRun, "checkpoint", f"{tmp_path}/new_checkpoint")
    with pytest.raises(StreamingQueryException, match="ahead of its checkpoint"):
        scoring.forecast_next_close(
            spark, run, source=source, target=f"{tmp_path}/forecasts"
        )
