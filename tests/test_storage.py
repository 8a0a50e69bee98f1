"""Test tables, archives and exports under reruns and failures. Database tests use embedded, in-memory Derby."""

import datetime as dt
import gzip
import re
import shutil
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests import plain_messages, plain_series
from tests.support import (
    START,
    assert_rows_equal,
    make_bar,
    write_stream_file,
    get_query_plan,
    read_rows,
    collect_rows,
    run_sql,
    to_dataframe,
    write_tables,
)
from wickflow.jobs import bar_table, dashboard, signal_table
from wickflow.operators.signals import all_signals
from wickflow.operators.skew import MIN_CHUNK_ROWS_SETTING
from wickflow.operators.slices import prune_by_hours
from wickflow.schemas import BAR_HISTORY, BAR_KEY, FRAMES, LIVE_SIGNALS, SIGNAL_TABLE
from wickflow.session import session_settings
from wickflow.sources import export, revisions
from wickflow.sources.archive import Archive
from wickflow.sources.inputs import get_input_path
from wickflow.sources.partitions import PartitionedFolder
from wickflow.sources.revisions import MergeRule
from wickflow.sources.tables import open_table
from wickflow.streaming import ingest, scoring
from wickflow.streaming.runs import StreamRun

MINUTES_PER_DAY = 1440


@pytest.fixture(params=["folder", "database"])
def location(request, spark, tmp_path):
    if request.param == "folder":
        return f"{tmp_path}/table"
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.file", f"{tmp_path}/derby.log"
    )
    return f"jdbc:derby:memory:db{uuid.uuid4().hex};create=true#bars"


def read_close_prices(table):
    return sorted(row["close"] for row in collect_rows(table.read(BAR_HISTORY)))


def data_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


@pytest.fixture
def lose_a_partition_once(monkeypatch):
    """Return a function that makes the next rewrite fail between deleting a partition and writing its replacement."""

    def inject_failure(pattern):
        def delete_partition_and_fail(self, df):
            monkeypatch.undo()
            shutil.rmtree(next(Path(self.folder.path).glob(pattern)))
            raise OSError("simulated failure")

        monkeypatch.setattr(PartitionedFolder, "_apply", delete_partition_and_fail)

    return inject_failure


def test_append_is_idempotent_per_batch(spark, location):
    table = open_table(spark, location)
    assert not table.exists()
    for batch_label, close in (("a-0", 1), ("a-1", 2), ("a-1", 3), ("b-0", 4)):
        table.append_once(to_dataframe(spark, [make_bar(0, close)]), batch_label)
    assert read_close_prices(table) == [1, 2, 4]


@pytest.mark.parametrize("location", ["database"], indirect=True)
def test_repeated_jdbc_task_commit_does_not_duplicate_rows(
    spark, location, monkeypatch
):
    original_jdbc = DataFrameWriter.jdbc

    def write_twice(writer, url, table, mode=None):
        for _ in range(2 if mode == "append" else 1):
            original_jdbc(writer, url, table, mode)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    table = open_table(spark, location)
    table.append_once(
        to_dataframe(spark, [make_bar(0, 1), make_bar(0, 1), make_bar(1, 2)]), "a-0"
    )
    assert read_close_prices(table) == [1, 1, 2]


def test_create_does_not_overwrite_existing_table(spark, location):
    table = open_table(spark, location)
    df = to_dataframe(
        spark, [make_bar(0, symbol="Ö星 "), make_bar(MINUTES_PER_DAY, market=None)]
    )
    table.create(df)
    with pytest.raises((AnalysisException, FileExistsError)):
        table.create(df.limit(1))
    assert_rows_equal(table.read(BAR_HISTORY), df, "bar_id")


def test_publish_overwrites_all_rows(spark, location):
    table = open_table(spark, location)
    for count in (5, 4, 3, 2, 1):
        table.publish(to_dataframe(spark, [make_bar(i, count) for i in range(count)]))
    assert read_close_prices(table) == [1]
    table.publish(to_dataframe(spark, []))
    assert read_close_prices(open_table(spark, location)) == []


def test_folder_table_rejects_mixed_write_modes(spark, tmp_path):
    df = to_dataframe(spark, [make_bar(0)])
    writers = {
        "create": lambda table: table.create(df),
        "append": lambda table: table.append_once(df, "a-0"),
        "append_by_day": lambda table: table.append_by_day(df, "a-0"),
        "merge": lambda table: table.merge(df, MergeRule(BAR_KEY)),
        "publish": lambda table: table.publish(df),
    }
    for initial_mode, write in writers.items():
        table = open_table(spark, f"{tmp_path}/{initial_mode}")
        write(table)
        for other_mode in writers.keys() - {initial_mode}:
            with pytest.raises((AnalysisException, ValueError)):
                writers[other_mode](table)
        assert read_close_prices(table) == [100]


def test_load_and_merge_upsert_by_key(spark, location):
    table = open_table(spark, location)
    table.load(
        to_dataframe(
            spark, [make_bar(0, 1), make_bar(1, 2), make_bar(MINUTES_PER_DAY, 3)]
        ),
        BAR_KEY,
    )
    table.merge(
        to_dataframe(spark, [make_bar(1, 20), make_bar(2 * MINUTES_PER_DAY, 4)]),
        MergeRule(BAR_KEY),
    )
    assert read_close_prices(table) == [1, 3, 4, 20]
    table.load(
        to_dataframe(spark, [make_bar(1, 30), make_bar(0, 5, symbol="BBB")]), BAR_KEY
    )
    assert read_close_prices(table) == [1, 3, 4, 5, 30]


def test_merge_rule_applies_ordering_and_totals_once_per_batch(
    spark, location, monkeypatch
):
    monkeypatch.setattr(revisions, "_REVISIONS_PER_SUMMARY", 2)
    table = open_table(spark, location)
    rule = MergeRule(BAR_KEY, order=["close"], totals=["volume"])
    batches = [
        [make_bar(0, 1), make_bar(1, 20)],
        [make_bar(0, 10), make_bar(1, 5)],
        [],
        [make_bar(0, 7), make_bar(MINUTES_PER_DAY, 3)],
        [make_bar(1, 20, trades=9)],
    ]
    for batch_id, rows in enumerate(batches):
        for _ in range(2):
            table.merge(to_dataframe(spark, rows), rule, f"a-{batch_id}")
    expected = [
        make_bar(0, 10, volume=300.0),
        make_bar(1, 20, volume=300.0, trades=9),
        make_bar(MINUTES_PER_DAY, 3),
    ]
    assert_rows_equal(
        table.read(BAR_HISTORY).select(*expected[0]), expected, "bar_time"
    )


def test_interrupted_compaction_does_not_double_count_changes(
    spark, tmp_path, monkeypatch
):
    table = open_table(spark, str(tmp_path))
    rule = MergeRule(BAR_KEY, totals=["close"])
    table.merge(to_dataframe(spark, [make_bar(0, 1)]), rule)
    with monkeypatch.context() as patch:
        patch.setattr(revisions.RevisionLog, "summarise", lambda *_: None)
        table.compact()
    table.merge(to_dataframe(spark, [make_bar(0, 2)]), rule)
    assert read_close_prices(table) == [3]


def test_small_merges_do_not_rewrite_partition_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(revisions, "_REVISIONS_PER_SUMMARY", 2)
    table = open_table(spark, str(tmp_path))
    table.load(
        to_dataframe(
            spark,
            [make_bar(n % 100, n**0.5, symbol=str(n // 100)) for n in range(20_000)],
        ),
        BAR_KEY,
    )
    mtimes = data_file_mtimes(tmp_path)
    for close in range(-8, 0):
        table.merge(
            to_dataframe(spark, [make_bar(0, close, symbol="7")]), MergeRule(BAR_KEY)
        )
    assert mtimes.items() <= data_file_mtimes(tmp_path).items()
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in data_file_mtimes(tmp_path).keys() - mtimes.keys()
        )
        < 20
    )
    for _ in range(2):
        assert table.read(BAR_HISTORY).agg(F.count("*"), F.min("close")).first() == (
            20_000,
            -1,
        )
        table.compact()
    assert "Exchange" not in get_query_plan(table.read(BAR_HISTORY))


def test_append_by_day_supports_partition_pruning_and_compaction(spark, tmp_path):
    table = open_table(spark, str(tmp_path))
    day = (START + dt.timedelta(1)).date()
    for batch_id in (0, 1, 1, 2):
        table.append_by_day(
            to_dataframe(
                spark,
                [
                    make_bar(batch_id + MINUTES_PER_DAY * days, days)
                    for days in range(3)
                ],
            ),
            f"a-{batch_id}",
        )
    for file_count in (3, 1):
        df = table.read(BAR_HISTORY, day, day)
        assert re.search(r"PartitionFilters: \[[^]]*bar_date", get_query_plan(df))
        assert [row.close for row in df.collect()] == [1] * 3 and len(
            df.inputFiles()
        ) == file_count
        table.compact()


def test_read_page_prunes_old_partitions_and_pushes_down_symbol_filter(
    spark, location, tmp_path
):
    history = [
        make_bar(day * MINUTES_PER_DAY + n, n, symbol=symbol)
        for day in range(12)
        for n in range(5)
        for symbol in ("AAA", "BBB")
    ]
    source = get_input_path(write_tables(tmp_path, bar_history=history), "bar_history")
    tables = dict(bars=location, signals=f"{location}_signals")
    bar_table.load_current_bars(spark, source=source, target=tables["bars"])
    signal_table.backfill_signals(spark, source=source, target=tables["signals"])
    page = dashboard.read_page(
        spark, **tables, symbol="BBB", bar_limit=7, signal_limit=4
    )
    actual = [
        row.signal_type or row.close
        for row in page.orderBy("section", "row_no").collect()
    ]
    assert actual == [3, 4, 0, 1, 2, 3, 4, "anomaly", "prediction", "trend", "anomaly"]
    if location.startswith("jdbc:"):
        assert "\"symbol\" = 'BBB'" in get_query_plan(page)
    else:
        assert len(
            page.inputFiles()
        ) == 8 + 1 and "EqualTo(symbol,BBB)" in get_query_plan(page)
    assert dashboard.read_page(spark, **tables, symbol="bbb").isEmpty()


@pytest.mark.parametrize("location", ["database"], indirect=True)
def test_jdbc_table_reads_credentials_and_key_width_from_session(spark, location):
    # These are dummy credentials. Derby uses a separate schema for each user.
    jdbc_options = dict(
        user="ann",
        password="made-up",
        driver="org.apache.derby.jdbc.EmbeddedDriver",
        keyWidth="3000",
    )
    with session_settings(
        spark,
        {f"spark.wickflow.jdbc.{name}": value for name, value in jdbc_options.items()},
    ):
        table = open_table(spark, location)
    table.load(to_dataframe(spark, [make_bar(0, symbol="L" * 2000)]), BAR_KEY)
    assert (
        read_close_prices(table) == [100] and not open_table(spark, location).exists()
    )


def test_backfill_preserves_other_symbols_and_sentiment(spark, location, tmp_path):
    sources = {
        symbol: write_stream_file(
            tmp_path / symbol, [make_bar(0, symbol=symbol)], BAR_HISTORY
        )
        for symbol in ("AAA", "BBB")
    }
    signal_table.backfill_signals(spark, source=sources["AAA"], target=location)
    signal_table.add_sentiment(spark, source=sources["AAA"], target=location)
    for source in sources.values():
        signal_table.backfill_signals(spark, source=source, target=location)
    stored = (
        open_table(spark, location).read(SIGNAL_TABLE).select("symbol", "signal_type")
    )
    assert sorted(stored.collect()) == [
        ("AAA", "sentiment"),
        ("AAA", "trend"),
        ("BBB", "trend"),
    ]


def test_jobs_read_and_write_folder_and_jdbc_tables(spark, location, tmp_path):
    history = [make_bar(i, 100 + i % 7) for i in range(30)]
    request = dict(
        request_id=1,
        requested_at=history[20]["bar_time"],
        symbol="AAA",
        bar_limit=3,
        signal_limit=4,
    )
    write_tables(tmp_path, bar_history=history, dashboard_requests=[request])
    requests_path = get_input_path(tmp_path, "dashboard_requests")
    open_table(spark, location).create(to_dataframe(spark, history))
    for _ in range(2):
        signal_table.backfill_signals(
            spark, source=location, target=f"{location}_signals"
        )
    expected = plain_series.signals(history)
    assert_rows_equal(
        open_table(spark, f"{location}_signals").read(SIGNAL_TABLE),
        expected,
        "bar_time signal_type",
    )
    assert (
        dashboard.serve_charts(spark, requests=requests_path, source=location).count()
        == 3
    )
    assert (
        dashboard.serve_signals(
            spark, requests=requests_path, source=f"{location}_signals"
        ).count()
        == 4
    )

    scoring.score_signals(
        spark,
        StreamRun(f"{tmp_path}/home"),
        source=get_input_path(tmp_path, "bar_history"),
        target=f"{location}_live",
    )
    assert_rows_equal(
        open_table(spark, f"{location}_live").read(LIVE_SIGNALS),
        expected,
        "bar_id signal_type",
    )


def test_candle_updates_accumulate_in_folder_and_jdbc_tables(
    spark, location, sample_dir, tmp_path
):
    frames = read_rows(sample_dir, "crypto_frames")[:300]
    for part in range(2):
        source = write_stream_file(tmp_path / "frames", frames[part::2], FRAMES)
    ingest.track_open_candles(
        spark,
        StreamRun(f"{tmp_path}/home", batch_limit=1),
        source=source,
        target=location,
    )
    candles = open_table(spark, location).read(ingest.CANDLE_TABLE)
    assert_rows_equal(
        candles, plain_messages.open_candles(frames), "symbol bar_interval bar_time"
    )


def test_backfill_merge_recovers_from_interrupted_compaction(
    spark, odd_dir, tmp_path, lose_a_partition_once
):
    options = dict(
        source=get_input_path(odd_dir, "backfill_bars"),
        target=f"{tmp_path}/bars",
        quarantine=f"{tmp_path}/rejects",
    )
    bar_table.load_current_bars(
        spark, source=get_input_path(odd_dir, "bar_history"), target=options["target"]
    )
    bar_table.merge_backfill(spark, **options)
    lose_a_partition_once("bar_date=2026-01-30")
    with pytest.raises(OSError):
        bar_table.compact_table(spark, target=options["target"])
    for _ in range(2):
        bar_table.merge_backfill(spark, **options)
        merged = open_table(spark, options["target"]).read(bar_table.CURRENT_BARS)
        assert_rows_equal(
            merged, run_sql(odd_dir, "upsert_backfill_bars"), "symbol bar_time"
        )


def test_signal_repair_matches_full_rescoring(spark, odd_dir, tmp_path, routes):
    options = dict(
        source=get_input_path(odd_dir, "bar_history"), target=f"{tmp_path}/signals"
    )
    signal_table.backfill_signals(spark, **options)
    signal_table.repair_signals(
        spark, backfill=get_input_path(odd_dir, "backfill_bars"), **options
    )
    expected = plain_series.signals(run_sql(odd_dir, "upsert_backfill_bars"))
    assert_rows_equal(
        open_table(spark, options["target"]).read(SIGNAL_TABLE),
        expected,
        "symbol bar_time signal_type",
    )

    mtimes = data_file_mtimes(options["target"])
    assert signal_table.repair_signals(
        spark, backfill=get_input_path(odd_dir, "backfill_bars"), **options
    ).isEmpty()
    assert data_file_mtimes(options["target"]) == mtimes


def test_signal_repair_does_not_shuffle_stored_details(
    spark, odd_dir, tmp_path, split, monkeypatch
):
    options = dict(
        source=get_input_path(odd_dir, "bar_history"), target=f"{tmp_path}/signals"
    )
    signal_table.backfill_signals(spark, **options)
    plans = []
    original_materialize = signal_table.materialize

    def capture_plan(df, purpose):
        plans.append(get_query_plan(df))
        return original_materialize(df, purpose)

    monkeypatch.setattr(signal_table, "materialize", capture_plan)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        signal_table.repair_signals(
            spark, backfill=get_input_path(odd_dir, "backfill_bars"), **options
        )
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plans[-1])
    assert sorted("details#" in columns for columns in shuffle_inputs) == [False, True]


def test_changed_signals_detects_value_and_null_position_changes(spark):
    signal = dict(
        bar_time=START,
        market="otc",
        signal_type="trend",
        direction="UP",
        confidence=0.5,
        details="{}",
    )
    overrides = [
        {},
        dict(market="stock"),
        dict(direction="DOWN"),
        dict(confidence=0.5 + 2**-53),
        dict(details="[]"),
    ]
    overrides += [
        dict(predicted_price=0.0),
        dict(confidence=None, predicted_price=0.5),
        {},
    ]
    stored = [{**signal, "symbol": str(i)} for i in range(len(overrides) - 1)]
    recomputed = [
        {**signal, "symbol": str(i), **override} for i, override in enumerate(overrides)
    ]
    changed_df = signal_table._changed_signals(
        to_dataframe(spark, recomputed, SIGNAL_TABLE),
        to_dataframe(spark, stored, SIGNAL_TABLE),
    )
    assert {row.symbol: row.old_direction for row in changed_df.collect()} == {
        **dict.fromkeys("123456", "UP"),
        "7": None,
    }


def test_prune_by_hours_keeps_only_matching_hours_per_symbol(spark):
    df = to_dataframe(
        spark,
        [make_bar(i, symbol=symbol) for i in range(180) for symbol in ("AAA", "BBB")],
    )
    with session_settings(spark, {MIN_CHUNK_ROWS_SETTING: "1"}):
        pruned_df = prune_by_hours(
            df, to_dataframe(spark, [make_bar(70), make_bar(71)])
        )
    assert_rows_equal(
        pruned_df.select(*make_bar(0)),
        [make_bar(i) for i in range(60, 120)],
        "symbol bar_time",
    )


def test_add_sentiment_idempotently_adds_one_signal_per_symbol(
    spark, odd_dir, tmp_path
):
    options = dict(
        source=get_input_path(odd_dir, "bar_history"), target=f"{tmp_path}/signals"
    )
    table = open_table(spark, options["target"])
    signal_table.backfill_signals(spark, **options)
    initial_count, symbol_count = (
        table.read(SIGNAL_TABLE).agg(F.count("*"), F.count_distinct("symbol")).first()
    )
    for _ in range(2):
        signal_table.add_sentiment(spark, **options)
    assert table.read(SIGNAL_TABLE).count() == initial_count + symbol_count


@pytest.mark.parametrize("interrupted", [False, True])
def test_archive_repair_rewrites_only_affected_partitions(
    spark, tmp_path, lose_a_partition_once, interrupted
):
    archive = Archive(spark, str(tmp_path))
    initial_bars = [
        make_bar(0),
        make_bar(1),
        make_bar(MINUTES_PER_DAY),
        make_bar(2 * MINUTES_PER_DAY, market="otc"),
    ]
    late_bars = [
        make_bar(0, 7, bar_id=9000),
        make_bar(2, bar_id=9001),
        make_bar(2 * MINUTES_PER_DAY, bar_id=9002),
        make_bar(MINUTES_PER_DAY, 5, bar_id=-1),
    ]
    archive.write(to_dataframe(spark, initial_bars))
    unaffected_mtimes = data_file_mtimes(
        tmp_path / "market=crypto/year=2026/month=1/day=6"
    )
    if interrupted:
        lose_a_partition_once("market=crypto/*/*/day=5")
        with pytest.raises(OSError):
            archive.repair(to_dataframe(spark, late_bars))
    archive.repair(to_dataframe(spark, late_bars))

    assert_rows_equal(
        archive.read().select(*initial_bars[0]),
        initial_bars[1:3] + late_bars[:3],
        "symbol bar_time",
    )
    assert (
        unaffected_mtimes
        and unaffected_mtimes.items() <= data_file_mtimes(tmp_path).items()
    )
    mtimes = data_file_mtimes(tmp_path)
    assert archive.repair(to_dataframe(spark, late_bars)).isEmpty()
    assert data_file_mtimes(tmp_path) == mtimes


def test_read_range_scans_only_matching_partitions(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.write(
        to_dataframe(
            spark,
            [
                make_bar(day * MINUTES_PER_DAY, symbol=market, market=market)
                for day in range(-7, 2)
                for market in ("a/b", "")
            ],
        )
    )
    result = archive.read_range("a/b", dt.date(2025, 12, 31), dt.date(2026, 1, 2))
    assert len(result.inputFiles()) == 3
    assert sorted((row["market"], row["day"]) for row in collect_rows(result)) == [
        ("a/b", 1),
        ("a/b", 2),
        ("a/b", 31),
    ]
    assert archive.read_range(
        "stock", dt.date(2025, 12, 31), dt.date(2026, 1, 2)
    ).isEmpty()


def test_export_round_trips_and_overwrites_only_exported_days(spark, tmp_path):
    symbols = ["AAA", "aaa", "AAA ", "", "..", "a/b", "a_b", "星", "L" * 400]
    bar_time = START + dt.timedelta(microseconds=1)
    signals = all_signals(
        to_dataframe(
            spark,
            [
                make_bar(i, symbol=symbol, bar_time=bar_time)
                for i, symbol in enumerate(symbols)
            ],
        )
    )
    next_day_signals = all_signals(to_dataframe(spark, [make_bar(MINUTES_PER_DAY)]))
    for df in (signals, next_day_signals, signals):
        export.write_export(df, str(tmp_path))
    assert_rows_equal(
        export.read_export(spark, str(tmp_path)),
        signals.union(next_day_signals),
        "symbol bar_time",
        0,
    )
    assert len(
        {directory.name.lower() for directory in tmp_path.glob("*/symbol_label=*")}
    ) == len(symbols)


def test_export_compresses_by_default_and_overwrites_uncompressed_files(
    spark, tmp_path
):
    signals = all_signals(
        to_dataframe(spark, [make_bar(i, 100 + i % 17 / 7) for i in range(200)])
    )
    export.write_export(signals, str(tmp_path), compression="none")
    (uncompressed,) = (path.read_bytes() for path in tmp_path.rglob("part-*"))
    export.write_export(signals, str(tmp_path))
    (compressed,) = (path.read_bytes() for path in tmp_path.rglob("part-*"))
    assert sorted(gzip.decompress(compressed).splitlines()) == sorted(
        uncompressed.splitlines()
    )
    assert 4 * len(compressed) < len(uncompressed)
    assert_rows_equal(
        export.read_export(spark, str(tmp_path)),
        signals,
        "symbol bar_time signal_type",
        0,
    )


def test_export_does_not_duplicate_signal_after_market_change(spark, tmp_path):
    for market in ("crypto", "stock", "stock"):
        export.write_export(
            all_signals(
                to_dataframe(spark, [make_bar(0, symbol="007", market=market)])
            ),
            str(tmp_path),
        )
        assert [
            row.market for row in export.read_export(spark, str(tmp_path)).collect()
        ] == [market]


def test_archive_appends_remain_idempotent_after_deduplication(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    initial_bars = [
        make_bar(0),
        make_bar(0, bar_id=1),
        make_bar(MINUTES_PER_DAY),
        make_bar(2 * MINUTES_PER_DAY, market="otc"),
        make_bar(2 * MINUTES_PER_DAY, bar_id=9000),
    ]
    archive.append_once(to_dataframe(spark, initial_bars), "a-0")
    unaffected_mtimes = data_file_mtimes(
        tmp_path / "market=crypto/year=2026/month=1/day=6"
    )
    archive.drop_superseded()
    for batch_label, rows in (("a-0", initial_bars), ("a-1", [make_bar(5)])):
        archive.append_once(to_dataframe(spark, rows), batch_label)
    assert sorted(row.bar_id for row in archive.read().collect()) == [
        1,
        5,
        MINUTES_PER_DAY,
        9000,
    ]
    assert (
        unaffected_mtimes
        and unaffected_mtimes.items() <= data_file_mtimes(tmp_path).items()
    )
