"""Test the quality rules, detectors and timestamp functions against hand-calculated boundary cases."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.support import UTC, assert_rows_equal, make_bar, collect_rows, to_dataframe
from wickflow.functions import times
from wickflow.operators import quality, signals
from wickflow.operators.detectors import (
    BUILT_IN_DETECTORS,
    AnomalyDetector,
    LinearPredictor,
    TrendDetector,
)
from wickflow.plans.signals import BreakoutDetector
from wickflow.schemas import BACKFILL_BARS

PRICES = dict(open=100.0, high=110.0, low=90.0, close=108.0, price=108.0, volume=1000.0)


def evaluate(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [
        row["result"]
        for row in collect_rows(df.select(column_fn(F.col("value")).alias("result")))
    ]


def test_reject_reason_is_first_failed_rule(spark):
    cases = [
        (
            None,
            [
                {},
                {"high": 107.99995},
                {"low": 100.00005},
                {"price": 108.00005},
                {"low": -5.0},
                {"symbol": ""},
            ],
        ),
        (
            "missing_field",
            [{"open": None}, {"close": math.nan}, {"symbol": None, "price": 0.0}],
        ),
        ("bad_price", [{"price": 0.0}, {"price": None}]),
        ("bad_volume", [{"volume": -1.0}, {"volume": None}]),
        ("high_below_low", [{"high": 89.0}]),
        ("high_not_highest", [{"high": 107.9998}]),
        ("low_not_lowest", [{"low": 100.0002}]),
        ("price_mismatch", [{"price": 108.0002}, {"price": math.nan}]),
        ("zero_volume", [{"volume": 0.0}]),
        ("not_finite", [{"volume": math.nan}, {"high": math.inf, "time_text": None}]),
        (
            "bad_time",
            [{"time_text": "2026-07-02 14:00:00"}, {"time_text": None, "market": None}],
        ),
        ("no_market", [{"market": None}]),
    ]
    base_row = dict(
        symbol="BTCUSDT", market="crypto", time_text="2026-07-02T14:00:00Z", **PRICES
    )
    rows = [
        {**base_row, **override, "reject_reason": reason}
        for reason, overrides in cases
        for override in overrides
    ]
    expected = [{**row, "backfill_id": i} for i, row in enumerate(rows)]
    bars = to_dataframe(spark, expected, BACKFILL_BARS)
    assert_rows_equal(
        quality.validate_bars(bars).select("backfill_id", "reject_reason"),
        expected,
        "backfill_id",
    )
    for stage, rules in (
        (quality.clean, quality.CLEANING_RULES),
        (quality.validate, quality.VALIDATION_RULES),
    ):
        valid_rows = [row for row in expected if row["reject_reason"] not in rules]
        assert_rows_equal(stage(bars).select("backfill_id"), valid_rows, "backfill_id")


def test_trend_thresholds_are_exclusive(spark):
    cases = [
        (8, "NEUTRAL"),
        (9, "WEAK_BULLISH"),
        (14, "WEAK_BULLISH"),
        (16, "STRONG_BULLISH"),
        (-9, "WEAK_BEARISH"),
        (-16, "STRONG_BEARISH"),
    ]
    expected = [
        make_bar(
            i,
            100 + body / 2,
            open=100 - body / 2,
            high=110.0,
            low=90.0,
            direction=direction,
            confidence=abs(body) / 20,
        )
        for i, (body, direction) in enumerate(cases)
    ]
    expected.append(
        make_bar(9, high=100.0, low=100.0, direction="NEUTRAL", confidence=0.0)
    )
    assert_rows_equal(
        signals.trend_signals(to_dataframe(spark, expected)).select(
            "bar_time", "direction", "confidence"
        ),
        expected,
        "bar_time",
    )


@pytest.mark.parametrize(
    ("volumes_and_ranges", "anomaly_type", "confidence"),
    [
        ([(100, 2)] * 10 + [(300, 5)], None, 3.0),
        ([(100, 2)] * 10 + [(301, 2)], "volume", 3.01),
        ([(100, 2)] * 10 + [(100, 6)], "price", 3.0),
        ([(100, 2)] * 10 + [(400, 6)], "volume_and_price", 4.0),
        ([(100, 0)] * 10 + [(100, 50)], None, 1.0),
        ([(2100, 2)] + [(100, 2)] * 19 + [(400, 2)], None, 2.0),
        ([(2100, 2)] + [(100, 2)] * 20 + [(400, 2)], "volume", 4.0),
    ],
)
def test_anomaly_thresholds_and_window(
    spark, volumes_and_ranges, anomaly_type, confidence
):
    bars = [
        make_bar(i, volume=volume, high=100.0 + price_range, low=100.0)
        for i, (volume, price_range) in enumerate(volumes_and_ranges)
    ]
    rows = collect_rows(
        signals.anomaly_signals(to_dataframe(spark, bars)).orderBy("bar_time")
    )
    assert [row["direction"] == "INSUFFICIENT_DATA" for row in rows[:11]] == [
        True
    ] * 10 + [False]
    assert (rows[-1]["anomaly_type"], rows[-1]["confidence"]) == (
        anomaly_type,
        pytest.approx(confidence),
    )


@pytest.mark.parametrize(
    ("closes", "estimate", "direction", "confidence"),
    [
        ([*range(1, 11), 10.5], 11, "UP", 1),
        ([*range(1, 11), 12], 11, "DOWN", 1),
        ([0.1] * 11, 0.1, "DOWN", 1),
        ([1, 2] * 5 + [1], 5 / 3, "UP", 1 / 33),
        ([1000, *range(2, 22), 23], 22, "DOWN", 1),
        ([1e9 + step % 2 for step in range(11)], 1e9 + 2 / 3, "DOWN", 1 / 33),
    ],
)
def test_linear_regression_predictions(spark, closes, estimate, direction, confidence):
    history = to_dataframe(
        spark, [make_bar(i, close) for i, close in enumerate(closes)]
    )
    latest = signals.prediction_signals(history).orderBy(F.desc("bar_time")).first()
    assert (latest.predicted_price, latest.direction) == (
        pytest.approx(estimate, rel=1e-12),
        direction,
    )
    assert latest.confidence == pytest.approx(confidence, rel=1e-5)


def test_prediction_with_large_window(spark):
    history = to_dataframe(
        spark, [make_bar(0, 999), *(make_bar(i, i) for i in range(1, 402))]
    )
    latest = (
        signals.prediction_signals(history, LinearPredictor(window_size=400))
        .orderBy(F.desc("bar_time"))
        .first()
    )
    assert (
        latest.window_size,
        latest.predicted_price,
        latest.confidence,
    ) == pytest.approx((400, 401, 1))


def test_detectors_do_not_affect_each_other(spark):
    history = to_dataframe(spark, [make_bar(i, 100 + i * i % 11) for i in range(40)])
    extra_detectors = [
        BreakoutDetector(),
        AnomalyDetector(window_size=35, signal_type="slow_anomaly"),
    ]
    expected = signals.all_signals(history).union(
        signals.all_signals(history, extra_detectors)
    )
    assert_rows_equal(
        signals.all_signals(history, [*extra_detectors, *BUILT_IN_DETECTORS]),
        expected,
        "bar_time signal_type",
        0,
    )
    with pytest.raises(ValueError, match="signal type of its own"):
        signals.all_signals(history, [TrendDetector(), TrendDetector(strong=0.9)])


def test_parses_only_valid_iso_timestamps(spark):
    instant = dt.datetime(2026, 7, 2, 14, tzinfo=UTC)
    valid_inputs = [
        "2026-07-02T14:00:00",
        "2026-07-02T14:00:00.000000999Z",
        "2026-07-02T19:30:00+05:30",
        "2026-07-01T14:01:00-23:59",
    ]
    invalid_dates = [
        "2026-02-30T14:00:00",
        "2026-7-2T14:00:00",
        "0000-01-01T00:00:00",
        "2026-07-02",
        "",
        "now",
        None,
    ]
    invalid_times = [
        f"2026-07-02T{suffix}"
        for suffix in (
            "14:00",
            "24:00:00",
            "14:00:60",
            "14:00:00\n",
            "14:00:00+0530",
            "14:00:00.",
        )
    ]
    assert (
        evaluate(
            spark, times.parse_iso_time, valid_inputs + invalid_dates + invalid_times
        )
        == [instant] * 4 + [None] * 13
    )


def test_formats_epoch_milliseconds_as_iso_timestamps(spark):
    millis = [0, -1, 1_783_000_800_070, 1_759_591_800_000, *times.ISO_MILLIS_RANGE]
    expected = [
        (
            dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(milliseconds=value)
        ).isoformat()
        for value in millis
    ]
    assert evaluate(spark, times.iso_text_of_millis, millis, "long") == expected


def test_trading_session_bounds(spark):
    cases = {
        "2026-07-02T13:29:59": [False, False],
        "2026-07-02T13:30:00": [True, True],
        "2026-07-02T20:00:00": [True, True],
        "2026-07-02T20:00:00.000001": [False, False],
        "2026-07-04T15:00:00": [False, False],
        "2024-01-02T13:30:00": [True, False],
        "2024-01-02T20:30:00": [False, True],
    }

    def in_session_by_time_zone(time_text):
        zones = (times.FIXED_SESSION_ZONE, times.EXCHANGE_ZONE)
        return F.array(
            *(
                times.in_trading_session(times.parse_iso_time(time_text), zone)
                for zone in zones
            )
        )

    assert evaluate(spark, in_session_by_time_zone, cases) == list(cases.values())
