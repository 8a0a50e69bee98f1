"""Live jobs lose no row, whatever its id or time, and a batch costs what its own rows cost."""

import datetime as dt
import json
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tests.support import (
    START,
    UTC,
    assert_rows_equal,
    make_bar,
    write_stream_file,
    minute,
    collect_rows,
    to_dataframe,
)
from wickflow import schemas
from wickflow.jobs.cleaning import publish_backfill
from wickflow.operators.messages import TopicNames
from wickflow.plans.scratch import read_with_pending_rows
from wickflow.schemas import (
    BACKFILL_BARS,
    BAR_HISTORY,
    BAR_TABLE,
    ENVELOPE,
    FRAMES,
    LONG,
    RAW_MESSAGES,
    STRING,
)
from wickflow.session import session_settings
from wickflow.sources import topics
from wickflow.sources.bar_store import stream_history
from wickflow.sources.tables import open_table
from wickflow.streaming import (
    chain,
    consumers,
    ingest,
    monitors,
    process,
    scoring,
    shaping,
)
from wickflow.streaming.runs import StreamRun

PRE_EPOCH_TIME = dt.datetime(1969, 7, 20, tzinfo=UTC)
PRICE_COLUMNS = ("open", "high", "low", "close", "price")


def make_stock_frame(frame_id, *times, close=10):
    items = [
        dict(T="b", S="AAA", t=start, v=5, **dict.fromkeys("ohlc", close))
        for start in times
    ]
    return dict(frame_id=frame_id, received_at=START, payload=json.dumps(items))


def make_backfill_bar(number, close, bar_time, fetched_at=START):
    wire = dict(
        symbol="AAA", market="stock", time_text=bar_time.isoformat(), volume=100.0
    )
    return dict(
        backfill_id=number,
        fetched_at=fetched_at,
        **wire,
        **dict.fromkeys(PRICE_COLUMNS, float(close)),
    )


def chain_locations(folder):
    return {
        name: f"{folder}/{name}"
        for name in ("raw_topics", "clean_topics", "bar_table", "signal_table")
    }


def test_a_backfill_after_live_bars_with_huge_ids_is_scored_and_wins(spark, tmp_path):
    names = TopicNames(raw_stock="in", clean_stock="out")
    places = chain_locations(tmp_path)
    run = StreamRun(f"{tmp_path}/home", topics=names)
    frames = write_stream_file(
        tmp_path / "frames",
        [make_stock_frame(2**60, minute(0).isoformat(), minute(1).isoformat())],
        FRAMES,
    )
    fetched = write_stream_file(
        tmp_path / "fetched",
        [make_backfill_bar(1, 11, minute(0)), make_backfill_bar(2, 12, minute(-5))],
        BACKFILL_BARS,
    )

    def catch_up():
        chain.run_chain(spark, run, stock_source=frames, **places)
        process.upsert_bars(
            spark,
            run.stage("upsert"),
            source=places["raw_topics"],
            target=f"{tmp_path}/current",
        )

    catch_up()
    publish_backfill(
        spark, source=fetched, target=places["raw_topics"], label="first", topics=names
    )
    catch_up()
    signals = (
        open_table(spark, places["signal_table"])
        .read(scoring.SIGNALS_WITH_LINEAGE)
        .orderBy("bar_id")
    )
    expected = [
        ("live", 2**60, 10),
        ("live", 2**60, 10),
        ("backup", 1, 11),
        ("backup", 2, 12),
    ]
    assert signals.select("origin", "source_id", "close").collect() == expected
    current = (
        open_table(spark, f"{tmp_path}/current").read(BAR_TABLE).orderBy("bar_time")
    )
    assert [row.close for row in current.collect()] == [12, 11, 10]


def test_a_lower_id_is_a_replay_only_if_it_was_scored(spark, tmp_path):
    for rows in (
        [make_bar(number) for number in range(100, 130)],
        [make_bar(5), make_bar(100), make_bar(129)],
        [make_bar(5), make_bar(6)],
    ):
        source = write_stream_file(tmp_path / "bars", rows, BAR_HISTORY)
    run = StreamRun(f"{tmp_path}/home", batch_limit=1)
    scoring.score_signals(spark, run, source=source, target=f"{tmp_path}/signals")
    signals = open_table(spark, f"{tmp_path}/signals").read(schemas.LIVE_SIGNALS)
    counts = dict(signals.groupBy("bar_id").count().collect())
    assert counts == {
        number: 1 if 100 <= number < 110 else 3 for number in (5, 6, *range(100, 130))
    }
    replayed = run.side_output(spark, "quarantine").read(schemas.struct(bar_id=LONG))
    assert sorted(row.bar_id for row in replayed.collect()) == [5, 100, 129]


def test_a_symbol_that_moves_to_a_new_kafka_partition_stays_in_order(
    spark, routes, tmp_path, monkeypatch
):
    ids = [*range(1000, 1012), *range(12)]
    rows = [
        make_bar(number) | dict(bar_id=bar_id, received_at=minute(number))
        for number, bar_id in enumerate(ids)
    ]
    landed = write_stream_file(tmp_path / "bars", rows, BAR_HISTORY)
    source = "topics:kafka://made-up:9092"
    monkeypatch.setattr(
        StreamRun, "bars", lambda run, spark, source: stream_history(spark, landed)
    )
    scoring.score_signals(
        spark,
        StreamRun(f"{tmp_path}/score"),
        source=source,
        target=f"{tmp_path}/signals",
    )
    signals = open_table(spark, f"{tmp_path}/signals").read(schemas.LIVE_SIGNALS)
    assert dict(signals.groupBy("bar_id").count().collect()) == dict(
        zip(ids, [1] * 10 + [3] * 14)
    )
    scoring.add_indicators(
        spark,
        StreamRun(f"{tmp_path}/track"),
        source=source,
        target=f"{tmp_path}/indicators",
    )
    assert open_table(spark, f"{tmp_path}/indicators").read(
        scoring.INDICATORS
    ).count() == len(ids)


def test_a_continuous_chain_ends_as_a_whole(spark, tmp_path):
    run = StreamRun(f"{tmp_path}/home", every_seconds=0.2)
    places = chain_locations(tmp_path)
    frames = write_stream_file(
        tmp_path / "frames", [make_stock_frame(1, START.isoformat())], FRAMES
    )
    with ThreadPoolExecutor() as threads:
        job = threads.submit(chain.run_chain, spark, run, stock_source=frames, **places)
        deadline = time.monotonic() + 120
        scored = tmp_path / "home/score/checkpoint/commits/0"
        while not (job.done() or scored.exists() or time.monotonic() > deadline):
            time.sleep(0.2)
        spark.streams.active[0].stop()
        job.result()
    assert not spark.streams.active
    assert (
        open_table(spark, places["signal_table"]).read(schemas.LIVE_SIGNALS).count()
        == 1
    )

    (tmp_path / "file").write_text("")
    with pytest.raises(StreamingQueryException):
        chain.run_chain(
            spark,
            run.stage("again"),
            stock_source=frames,
            archive=f"{tmp_path}/file/archive",
            **places,
        )
    assert not spark.streams.active


def test_market_hours_follow_the_given_clock_and_unreadable_times_are_reported(
    spark, tmp_path
):
    times = [
        "2026-01-05T14:29:59Z",
        "2026-01-05T09:30:00-05:00",
        "2026-01-05T21:00:00",
        "2026-01-05T21:00:01Z",
        "soon",
    ]
    run = StreamRun(f"{tmp_path}/home")
    frames = write_stream_file(
        tmp_path / "frames", [make_stock_frame(1, *times)], FRAMES
    )
    options = dict(market_hours=True, session_zone="America/New_York")
    ingest.ingest_feeds(
        spark, run, stock_source=frames, target=f"{tmp_path}/raw", **options
    )
    assert sorted(
        row.item_index
        for row in topics.FolderTopics(spark, f"{tmp_path}/raw").read().collect()
    ) == [1, 2]
    rejects = run.side_output(spark, "quarantine").read(
        schemas.struct(item_index=schemas.INT, reject_reason=STRING)
    )
    assert rejects.collect() == [(4, "bad_time")]


def test_old_and_late_messages_are_in_a_session_or_set_aside(spark, tmp_path):
    batches = [
        [PRE_EPOCH_TIME, minute(0), minute(10), minute(40)],
        [minute(41)],
        [minute(5), PRE_EPOCH_TIME],
    ]
    for number, times in enumerate(batches):
        rows = [
            dict(message_id=10 * number + n, topic="raw.stocks", broker_time=at)
            for n, at in enumerate(times)
        ]
        source = write_stream_file(tmp_path / "messages", rows, RAW_MESSAGES)
    run = StreamRun(f"{tmp_path}/home", batch_limit=1)
    monitors.track_feed_sessions(
        spark, run, source=source, target=f"{tmp_path}/sessions"
    )
    sessions = collect_rows(
        read_with_pending_rows(
            spark, f"{tmp_path}/sessions", monitors.SESSIONS
        ).orderBy("first_time")
    )
    found = [
        (row["first_time"], row["last_time"], row["message_count"]) for row in sessions
    ]
    assert found == [
        (PRE_EPOCH_TIME, PRE_EPOCH_TIME, 1),
        (minute(0), minute(10), 3),
        (minute(40), minute(41), 2),
    ]
    assert [
        row.message_id
        for row in run.side_output(spark, "late").read(ENVELOPE).collect()
    ] == [21]


def test_old_and_late_bars_are_matched_or_set_aside(spark, tmp_path):
    live = [
        [make_bar(0, received_at=PRE_EPOCH_TIME), make_bar(60)],
        [make_bar(61)],
        [make_bar(29), make_bar(1, received_at=PRE_EPOCH_TIME)],
    ]
    fetched = [
        [
            make_backfill_bar(0, 7, minute(0), PRE_EPOCH_TIME),
            make_backfill_bar(1, 7, minute(29), minute(70)),
        ],
        [],
        [],
    ]
    for bars, backups in zip(live, fetched):
        sources = dict(source=write_stream_file(tmp_path / "live", bars, BAR_HISTORY))
        sources["backup_source"] = write_stream_file(
            tmp_path / "backup", backups, BACKFILL_BARS
        )
    run = StreamRun(f"{tmp_path}/home", batch_limit=1)
    monitors.alert_on_mismatches(spark, run, **sources, target=f"{tmp_path}/alerts")
    alerts = open_table(spark, f"{tmp_path}/alerts").read(monitors.MISMATCHES)
    assert sorted(alerts.select("bar_id", "backfill_id").collect()) == [(0, 0), (29, 1)]
    assert run.side_output(spark, "late").read(schemas.struct(id=LONG)).collect() == [
        (1,)
    ]


def price_board(spark, run, *, source, target):
    process.publish_clean(
        spark, run.stage("publish"), source=source, target=f"{run.home}/clean"
    )
    consumers.publish_live_prices(
        spark, run.stage("board"), source=f"{run.home}/clean", target=target
    )


@pytest.mark.parametrize(
    "job",
    [
        scoring.score_signals,
        scoring.alert_on_anomalies,
        scoring.add_indicators,
        scoring.forecast_next_close,
        shaping.dedupe_bars,
        shaping.build_candles,
        process.upsert_bars,
        monitors.track_feed_sessions,
        price_board,
    ],
    ids=lambda job: job.__name__,
)
def test_a_batch_of_one_bar_leaves_idle_symbols_alone(spark, tmp_path, job):
    def message(row):
        wire = {
            name: row[name] for name in ("symbol", "market", *PRICE_COLUMNS, "volume")
        }
        payload = json.dumps({**wire, "timestamp": row["bar_time"].isoformat()})
        sent = dict(message_id=row["bar_id"], broker_time=row["received_at"])
        return dict(sent, message_key=row["symbol"], payload=payload)

    def rows_written_for(bars):
        takes_messages = job in (
            process.upsert_bars,
            monitors.track_feed_sessions,
            price_board,
        )
        rows, schema = (
            (list(map(message, bars)), RAW_MESSAGES)
            if takes_messages
            else (bars, BAR_HISTORY)
        )
        earlier = set(Path(run.home).rglob("part-*"))
        job(
            spark,
            run,
            source=write_stream_file(tmp_path / "source", rows, schema),
            target=f"{run.home}/target",
        )
        return sum(
            pq.read_metadata(path).num_rows
            for path in set(Path(run.home).rglob("part-*")) - earlier
        )

    run = StreamRun(f"{tmp_path}/home")
    assert (
        rows_written_for(
            [make_bar(n % 10, symbol=str(n // 10), bar_id=n) for n in range(20_000)]
        )
        >= 2000
    )
    assert 0 < rows_written_for([make_bar(10, symbol="7", bar_id=20_000)]) <= 20


def test_kafka_messages_keep_content_order_and_provenance(spark):
    message = dict(
        broker_time=START, message_key="星", topic="raw.stocks", origin="live"
    )
    ids = [(7, 1, "c"), (7, 0, "b"), (5, 2, "a")]
    sent = [
        dict(message, source_id=frame, item_index=item, payload=text)
        for frame, item, text in ids
    ]
    records = topics.to_kafka_records(
        to_dataframe(spark, sent, ENVELOPE), ["source_id", "item_index"]
    ).coalesce(1)
    place = {
        "offset": F.monotonically_increasing_id(),
        "partition": F.lit(2),
        "timestamp": F.lit(START),
    }
    stored = records.withColumns(
        {**place, **{name: F.col(name).cast("binary") for name in ("key", "value")}}
    )
    received = (
        topics.from_kafka_records(stored, ["raw.stocks"])
        .orderBy("message_id")
        .drop("message_id")
    )
    assert [row.payload for row in received.collect()] == ["a", "b", "c"]
    assert_rows_equal(received, sent, "payload")


def test_kafka_gets_the_callers_options_and_equal_offsets_stay_apart(
    spark, monkeypatch
):
    places = [
        (topic, number, 7, START, None, None, None)
        for topic in ("coins", "raw.stocks")
        for number in (0, 1)
    ]
    columns = (
        "key binary, value binary, headers array<struct<key: string, value: binary>>"
    )
    records = spark.createDataFrame(
        places,
        f"topic string, partition int, offset long, timestamp timestamp, {columns}",
    )
    calls = []
    monkeypatch.setattr(
        DataStreamReader, "load", lambda _, **options: calls.append(options) or records
    )
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda _, **options: calls.append(options)
    )
    settings = {
        "spark.wickflow.kafka.retries": "9",
        "spark.wickflow.kafka.security.protocol": "SSL",
    }
    with session_settings(spark, settings):
        kafka = topics.open_topics(spark, "kafka://broker.invalid:9092")
    received = kafka.subscribe_raw(TopicNames(raw_crypto="coins"), batch_limit=50)
    kafka.forward(received, "a-0")

    assert received.select("message_id").distinct().count() == 4
    shared = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.security.protocol": "SSL",
    }
    assert (
        calls[0].items()
        >= {
            **shared,
            "subscribe": "coins,raw.stocks",
            "maxOffsetsPerTrigger": 50,
        }.items()
    )
    assert (
        calls[1].items()
        >= {**shared, "kafka.retries": "9", "kafka.acks": "all"}.items()
    )


def test_a_batch_of_few_uneven_files_is_decoded_evenly(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    loads = []
    for count in (400, *[1] * cores):
        source = write_stream_file(
            tmp_path / "bars",
            [make_bar(number) for number in range(count)],
            BAR_HISTORY,
        )

    def with_task(rows):
        return rows.withColumn("task", F.spark_partition_id())

    def note_loads(batch):
        loads.extend(count for _, count in batch.rows.groupBy("task").count().collect())

    run = StreamRun(f"{tmp_path}/home")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        run.each_batch(run.bars(spark, source), note_loads, decode=with_task)
    assert sum(loads) == 400 + cores
    assert len(loads) == cores and max(loads) < 1.1 * sum(loads) / cores
