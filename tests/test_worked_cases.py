"""Test queries on small datasets against manually calculated results."""

import math

import pytest

from tests.support import (
    START,
    make_bar,
    minute,
    collect_rows,
    to_dataframe,
    write_tables,
)
from wickflow.operators import correlation
from wickflow.plans import dashboard, indicators, models, processing, signals, storage
from wickflow.schemas import WATCHLISTS
from wickflow.session import session_settings
from wickflow.workspace import Scratch

# AAA rises by 1 per minute for ten bars, followed by one bar with 4x the volume and one with 3x the range.
RISING_BARS = [make_bar(n, 100 + n) for n in range(10)]
RISING_BARS += [
    make_bar(10, 108, volume=400.0),
    make_bar(11, 114, open=109.0, high=115.0, low=109.0),
]
# BBB is missing minutes 1 and 2. Minute 3 arrives late and is duplicated, then minute 0 is corrected.
IRREGULAR_BARS = [
    make_bar(0, 10, symbol="BBB", bar_id=20),
    make_bar(4, 8, symbol="BBB", bar_id=21, volume=300.0),
    *[make_bar(3, 20, symbol="BBB", bar_id=22, received_at=minute(6))] * 2,
    make_bar(0, 16, symbol="BBB", bar_id=23, received_at=minute(7)),
]


def make_backfill_bar(backfill_id, minute_offset, close, **overrides):
    backfill_fields = dict(
        backfill_id=backfill_id,
        fetched_at=START,
        time_text=minute(minute_offset).isoformat(),
    )
    return make_bar(minute_offset, close, symbol="BBB", **backfill_fields, **overrides)


def make_watchlist_entries(*watchlists):
    entries = [
        (watchlist_id, symbol)
        for watchlist_id, symbols in enumerate(watchlists)
        for symbol in symbols
    ]
    return [
        dict(entry_id=n, watchlist_id=watchlist_id, symbol=symbol)
        for n, (watchlist_id, symbol) in enumerate(entries)
    ]


TABLES = dict(
    bar_history=RISING_BARS + IRREGULAR_BARS,
    backfill_bars=[
        make_backfill_bar(0, 0, 16),
        make_backfill_bar(1, 1, 17),
        make_backfill_bar(2, 3, 20.5),
        make_backfill_bar(3, 2, 9, volume=0.0),
    ],
    dashboard_requests=[
        dict(request_id=n, requested_at=minute(n), symbol="BBB", bar_limit=2)
        for n in (0, 2, 6)
    ],
    raw_messages=[
        dict(
            message_id=n,
            topic="t",
            topic_partition=0,
            topic_offset=n + 3 * (n > 4),
            message_key="AB"[n == 0],
        )
        for n in range(200)
    ],
)

CASES = [
    (
        signals.anomalous_bars,
        "true",
        "bar_time anomaly_type",
        [(minute(10), "volume"), (minute(11), "price")],
    ),
    (
        signals.anomalous_bars,
        "true",
        "volume_ratio price_ratio",
        [(100 / (1400 / 11), 3), (4, 1)],
    ),
    (
        signals.anomaly_episodes,
        "true",
        "first_time bar_count volume_bars price_bars",
        [(minute(10), 2, 1, 1)],
    ),
    (
        signals.top_daily_anomalies,
        "true",
        "rank_no trend_direction",
        [(1, "NEUTRAL"), (2, "STRONG_BULLISH")],
    ),
    (
        signals.trend_signals,
        "confidence > 0",
        "direction confidence upper_shadow",
        [("STRONG_BULLISH", 5 / 6, 1)],
    ),
    (
        signals.prediction_signals,
        "window_size > 9",
        "direction predicted_price",
        [("DOWN", 111 - 8 / 11), ("UP", 110)],
    ),
    (
        signals.prediction_accuracy,
        "true",
        "mae naive_mae hit_rate",
        [((2 + 3 + 8 / 11) / 2, 3.5, 1)],
    ),
    (
        signals.prediction_window_search,
        "is_best",
        "window_size mae",
        [(20, (2 + 3 + 8 / 11) / 2)],
    ),
    (
        signals.custom_detector_signals,
        "direction = 'BREAK_UP'",
        "bar_time confidence",
        [(minute(11), 4)],
    ),
    (
        signals.signal_forward_returns,
        "direction = 'UP'",
        "horizon mean_return up_share",
        [(1, 6 / 108, 1)],
    ),
    (
        signals.market_breadth,
        "anomalous > 0",
        "minute_start rising",
        [(minute(10), 0), (minute(11), 1)],
    ),
    (
        signals.stream_anomaly_alerts,
        "true",
        "bar_id anomaly_type",
        [(10, "volume"), (11, "price")],
    ),
    (
        signals.export_daily_signals,
        "true",
        "symbol signal_count anomaly_count",
        [("AAA", 16, 2), ("BBB", 3, 0)],
    ),
    (
        signals.repair_signal_table,
        "true",
        "bar_time old_direction new_direction",
        [(minute(1), None, "NEUTRAL")],
    ),
    (
        signals.anomaly_threshold_sweep,
        "window_size = 10 AND price_limit = 4",
        "volume_limit flagged_bars",
        [(2, 1), (3, 1), (5, 0)],
    ),
    (
        signals.backtest_signals,
        "symbol = 'AAA'",
        "signal_type trade_count winning_trades log_return hold_log_return",
        [
            ("prediction", 1, 1, math.log(114 / 108), math.log(1.14)),
            ("trend", 0, 0, 0, math.log(1.14)),
        ],
    ),
    (
        indicators.session_vwap,
        "symbol = 'BBB'",
        "session_volume session_vwap",
        [(100, 16), (200, 18), (500, 12)],
    ),
    (
        indicators.fill_short_gaps,
        "filled",
        "minute_start close volume",
        [(minute(1), 16, 0), (minute(2), 16, 0)],
    ),
    (
        indicators.resample_bars,
        "symbol = 'BBB'",
        "open high low close volume",
        [(16, 21, 7, 8, 500)] * 3,
    ),
    (
        indicators.stream_resample_bars,
        "symbol = 'BBB'",
        "open high low close bar_count",
        [(16, 21, 7, 8, 3)],
    ),
    (
        models.normalised_feature_vectors,
        "symbol = 'BBB'",
        "close_scaled volume_scaled",
        [(0, 1), (2 / 3, 0), (1, 0)],
    ),
    (storage.bar_gaps, "true", "last_before missing_bars", [(minute(0), 2)]),
    (
        storage.compact_bar_table,
        "stored_rows > 1",
        "bar_id version_count revised",
        [(22, 1, False), (23, 2, True)],
    ),
    (
        storage.late_bar_audit,
        "late_bars > 0",
        "retry_copies repeated_bars max_seconds_behind",
        [(1, 1, 60)],
    ),
    (
        storage.stream_dedupe_bars,
        "symbol = 'BBB'",
        "bar_id close",
        [(20, 10), (21, 8), (22, 20)],
    ),
    (
        storage.quarantine_bars,
        "true",
        "backfill_id reject_reason",
        [(3, "zero_volume")],
    ),
    (
        storage.clean_backfill_bars,
        "true",
        "backfill_id price_range",
        [(0, 2), (1, 2), (2, 2)],
    ),
    (
        storage.daily_quality_report,
        "true",
        "outcome outcome_share",
        [("accepted", 0.75), ("zero_volume", 0.25)],
    ),
    (
        storage.reconcile_backup_feed,
        "paired > 0",
        "paired only_stored only_backup max_price_gap",
        [(2, 1, 1, 0.5)],
    ),
    (
        storage.stream_backup_mismatches,
        "true",
        "bar_id live_close backup_close",
        [(20, 10, 16), (22, 20, 20.5)],
    ),
    (
        storage.upsert_backfill_bars,
        "symbol = 'BBB'",
        "close merge_action",
        [(8, "kept"), (16, "confirmed"), (17, "inserted"), (20.5, "updated")],
    ),
    (
        dashboard.daily_top_movers,
        "true",
        "side symbol day_return",
        [("gainer", "AAA", 0.14), ("loser", "BBB", -0.5)],
    ),
    (
        dashboard.latest_bars,
        "symbol = 'BBB'",
        "bar_no close",
        [(1, 16), (2, 20), (3, 8)],
    ),
    (
        dashboard.price_as_known,
        "true",
        "request_id known_close final_close",
        [(0, None, None), (2, 10, 16), (6, 8, 8)],
    ),
    (
        dashboard.serve_chart_requests,
        "request_id = 6",
        "bar_no close latest_change",
        [(1, 20, None), (2, 8, -12)],
    ),
    (processing.lost_offset_ranges, "true", "first_missing last_missing", [(5, 7)]),
    (
        processing.heavy_message_keys,
        "true",
        "message_key message_count topic_messages",
        [("A", 199, 200)],
    ),
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize(
    "query, condition, columns, expected",
    CASES,
    ids=[case[0].__name__ for case in CASES],
)
def test_query_returns_expected_rows(
    spark, tables, query, condition, columns, expected
):
    rows = collect_rows(query(spark, tables).where(condition).select(*columns.split()))
    expected_approx = [
        [
            pytest.approx(value) if type(value) in (int, float) else value
            for value in row
        ]
        for row in expected
    ]
    assert sorted(list(row.values()) for row in rows) == expected_approx


def test_correlation_excludes_constant_returns_regardless_of_partitioning(spark):
    close_fns = {
        "AAA": lambda n: 2**n,
        "BBB": lambda n: 100 + n * n % 7,
        "CCC": lambda n: 200 + 2 * (n * n % 7),
    }
    bars = [
        make_bar(1440 * day + n, close_fn(n), symbol=symbol)
        for symbol, close_fn in close_fns.items()
        for day in range(9)
        for n in range(8 + day)
    ]
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        result = correlation.watchlist_correlations(
            to_dataframe(spark, make_watchlist_entries(close_fns), WATCHLISTS),
            to_dataframe(spark, bars),
        )
        assert result.collect() == [("BBB", "CCC", 99, pytest.approx(1))]


def test_duplicate_watchlists_do_not_add_pairs(spark):
    spans = spark.createDataFrame(
        [("A", 0, 9), ("B", 5, 20), ("C", 15, 30)],
        "symbol string, first long, last long",
    )
    watchlists = to_dataframe(
        spark, make_watchlist_entries(*["ABC", "cba", "ABCX"] * 50), WATCHLISTS
    )
    with Scratch() as scratch:
        assert sorted(
            correlation.watched_pairs(watchlists, spans, scratch).collect()
        ) == [("A", "B"), ("B", "C")]
