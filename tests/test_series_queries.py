"""Test signal, indicator and sketch queries that have no SQL reference against pure-Python implementations."""

import math
from collections import Counter, defaultdict

import pytest

from tests import plain_series as plain
from tests.support import (
    assert_rows_equal,
    max_row_per_key,
    group_rows,
    read_rows,
    collect_rows,
    run_sql,
)
from wickflow.plans import dashboard, indicators, signals, storage


@pytest.fixture
def history(data_dir):
    return read_rows(data_dir, "bar_history")


def directions_by_key(rows):
    return {
        (row["symbol"], row["bar_time"], row["signal_type"]): row["direction"]
        for row in rows
    }


def test_signal_table(spark, data_dir, history):
    expected = plain.signals(plain.latest_bars(history))
    assert_rows_equal(
        signals.backfill_signal_table(spark, data_dir),
        expected,
        "symbol bar_time signal_type",
    )


def test_streaming_signals(spark, data_dir, history):
    expected = plain.signals(plain.deduplicate_arrivals(history), "bar_id")
    assert_rows_equal(
        signals.score_signal_stream(spark, data_dir), expected, "bar_id signal_type"
    )


def test_resampled_signals(spark, data_dir, history):
    expected = plain.signals(
        plain.candles(plain.latest_bars(history), 5), "bucket_start"
    )
    assert_rows_equal(
        signals.resampled_signals(spark, data_dir),
        expected,
        "symbol bucket_start signal_type",
    )


def test_repair_reports_changed_directions(spark, data_dir, history):
    old_directions = directions_by_key(plain.signals(plain.latest_bars(history)))
    comparison_rows = [
        {
            **row,
            "new_direction": row["direction"],
            "old_direction": old_directions.get(
                (row["symbol"], row["bar_time"], row["signal_type"])
            ),
        }
        for row in plain.signals(run_sql(data_dir, "upsert_backfill_bars"))
    ]
    expected = [
        row for row in comparison_rows if row["new_direction"] != row["old_direction"]
    ]
    assert_rows_equal(
        signals.repair_signal_table(spark, data_dir),
        expected,
        "symbol bar_time signal_type",
    )


def test_order_drift(spark, data_dir, history):
    live = directions_by_key(
        plain.signals(plain.deduplicate_arrivals(history), "bar_id")
    )
    batch = directions_by_key(plain.signals(plain.latest_bars(history)))
    counts = defaultdict(
        lambda: Counter(agreeing=0, differing=0, only_live=0, only_batch=0)
    )
    for key in live.keys() | batch.keys():
        status = "agreeing" if live.get(key) == batch.get(key) else "differing"
        counts[key[0], key[2]][
            (
                "only_live"
                if key not in batch
                else "only_batch" if key not in live else status
            )
        ] += 1
    expected = [
        dict(symbol=symbol, signal_type=signal_type, **status_counts)
        for (symbol, signal_type), status_counts in counts.items()
    ]
    assert_rows_equal(
        signals.signal_order_drift(spark, data_dir), expected, "symbol signal_type"
    )


def test_next_close_forecast(spark, data_dir, history):
    assert_rows_equal(
        signals.stream_next_close_forecast(spark, data_dir),
        plain.forecasts(history),
        "symbol",
    )


@pytest.mark.parametrize(
    "query", [indicators.ema_close, indicators.wilder_rsi], ids=["ema", "rsi"]
)
def test_smoothed_indicators(spark, data_dir, history, query):
    assert_rows_equal(
        query(spark, data_dir),
        plain.indicators(plain.latest_bars(history)),
        "symbol bar_time",
        1e-11,
    )


def test_crossovers(spark, data_dir, history):
    assert_rows_equal(
        indicators.ema_crossovers(spark, data_dir),
        plain.crossovers(plain.latest_bars(history)),
        "symbol bar_time",
    )


def test_streaming_indicators(spark, data_dir, history):
    assert_rows_equal(
        indicators.stream_indicators(spark, data_dir),
        plain.indicators(plain.in_order_arrivals(history)),
        "symbol bar_time",
    )


def test_screener(spark, data_dir, history):
    bars = plain.latest_bars(history)
    directions = directions_by_key(plain.signals(bars))
    latest_by_symbol = {
        row["symbol"]: row
        for row in max_row_per_key(plain.indicators(bars), "symbol", "bar_time")
    }
    for symbol, row in latest_by_symbol.items():
        for signal_type in ("trend", "anomaly", "prediction"):
            row[f"{signal_type}_direction"] = directions.get(
                (symbol, row["bar_time"], signal_type), "INSUFFICIENT_DATA"
            )
    result = dashboard.watchlist_screener(spark, data_dir)
    entries = {
        (row["watchlist_id"], row["symbol"].upper())
        for row in read_rows(data_dir, "watchlists")
        if row["symbol"]
    }
    expected = [
        {
            **latest_by_symbol.get(symbol, dict.fromkeys(result.columns)),
            "watchlist_id": watchlist_id,
            "symbol": symbol,
        }
        for watchlist_id, symbol in entries
    ]
    assert_rows_equal(result, expected, "watchlist_id symbol")


def assert_near_quantile(estimate, values, quantile):
    sorted_values = sorted(values)
    min_rank = math.floor((quantile - 0.002) * len(sorted_values))
    max_rank = math.ceil((quantile + 0.002) * len(sorted_values))
    assert (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, len(sorted_values)) - 1]
    )


def test_delay_percentiles(spark, data_dir, history):
    bars_by_market_day = group_rows(
        [
            {**row, "day": row["received_at"].date()}
            for row in history
            if row["bar_time"]
        ],
        "market day",
    )
    for row in collect_rows(storage.approx_delay_percentiles(spark, data_dir)):
        delays = [
            (bar["received_at"] - bar["bar_time"]).total_seconds()
            for bar in bars_by_market_day.pop((row["market"], row["received_date"]))
        ]
        assert row["row_count"] == len(delays)
        for percentile in (50, 95, 99):
            assert_near_quantile(
                row[f"p{percentile}_seconds"], delays, percentile / 100
            )
    assert not bars_by_market_day


def test_anomaly_thresholds(spark, data_dir):
    signal_rows = collect_rows(signals.anomaly_signals(spark, data_dir))
    signals_by_symbol = group_rows(
        [row for row in signal_rows if row["history_size"] >= 10], "symbol"
    )
    for row in collect_rows(signals.approx_anomaly_thresholds(spark, data_dir)):
        scored_bars = signals_by_symbol.pop((row["symbol"],))
        assert row["scored_bars"] == len(scored_bars)
        for metric in ("volume", "price"):
            assert_near_quantile(
                row[f"{metric}_limit"],
                [bar[f"{metric}_ratio"] for bar in scored_bars],
                0.99,
            )
    assert not signals_by_symbol


def test_active_symbols(spark, data_dir, history):
    keys_by_period = defaultdict(list)
    for row in filter(lambda row: row["bar_time"], history):
        day = row["bar_time"].date()
        for grain, start in (
            ("day", day),
            ("month", day.replace(day=1)),
            ("all", None),
        ):
            keys_by_period[row["market"], grain, start].append(
                (row["symbol"], row["bar_time"])
            )
    for row in collect_rows(storage.approx_active_symbols(spark, data_dir)):
        bar_keys = keys_by_period.pop(
            (row["market"], row["grain"], row["period_start"])
        )
        assert row["row_count"] == len(bar_keys)
        assert row["bar_count"] == pytest.approx(len(set(bar_keys)), rel=0.05, abs=2)
        assert row["symbol_count"] == pytest.approx(
            len(dict(bar_keys)), rel=0.05, abs=2
        )
    assert not keys_by_period
