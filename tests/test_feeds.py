"""Compare frame and raw message queries with pure Python reference implementations."""

import datetime as dt
import json
from collections import Counter

import pytest

from tests import plain_messages as plain
from tests import plain_series
from tests.support import (
    assert_rows_equal,
    max_row_per_key,
    group_rows,
    read_rows,
    collect_rows,
)
from wickflow.plans import ingest, processing

FEEDS = ("stock", "crypto")


@pytest.fixture
def messages(data_dir):
    return read_rows(data_dir, "raw_messages")


def decode_feed(data_dir, feed):
    return plain.decode_frames(feed, read_rows(data_dir, f"{feed}_frames"))


def expected_published_bars(data_dir, *feeds):
    return [
        bar for feed in feeds for bar in decode_feed(data_dir, feed)[0] if bar["closed"]
    ]


def test_stock_feed(spark, data_dir):
    assert_rows_equal(
        ingest.ingest_stock_feed(spark, data_dir),
        expected_published_bars(data_dir, "stock"),
        "frame_id item_index",
        0,
    )


def test_market_hours_feed(spark, data_dir):
    def is_in_session(timestamp):
        local_time = timestamp.astimezone(dt.timezone(dt.timedelta(hours=-4)))
        return local_time.weekday() < 5 and dt.time(
            9, 30
        ) <= local_time.time() <= dt.time(16)

    timestamped = [
        (bar, plain.parse_timestamp(bar["time_text"]))
        for bar in expected_published_bars(data_dir, "stock")
    ]
    expected = [
        bar for bar, timestamp in timestamped if timestamp and is_in_session(timestamp)
    ]
    assert 0 < len(expected) < len(timestamped)
    assert_rows_equal(
        ingest.ingest_market_hours_feed(spark, data_dir),
        expected,
        "frame_id item_index",
        0,
    )


def test_crypto_feed(spark, data_dir):
    assert_rows_equal(
        ingest.ingest_crypto_feed(spark, data_dir),
        expected_published_bars(data_dir, "crypto"),
        "frame_id",
        0,
    )


def test_watched_feeds(spark, data_dir):
    watched_symbols = {
        entry["symbol"].upper()
        for entry in read_rows(data_dir, "watchlists")
        if entry["symbol"]
    }
    expected = [
        bar
        for bar in expected_published_bars(data_dir, *FEEDS)
        if bar["symbol"] in watched_symbols
    ]
    assert_rows_equal(
        ingest.ingest_watched_feeds(spark, data_dir),
        expected,
        "topic frame_id item_index",
        0,
    )


def test_frame_quarantine(spark, data_dir):
    expected = [reject for feed in FEEDS for reject in decode_feed(data_dir, feed)[1]]
    assert_rows_equal(
        ingest.quarantine_frames(spark, data_dir), expected, "feed frame_id item_index"
    )


def test_feed_counts(spark, data_dir):
    expected = []
    for feed in FEEDS:
        frames = [
            {**frame, "day": frame["received_at"].date()}
            for frame in read_rows(data_dir, f"{feed}_frames")
        ]
        for (day,), group in group_rows(frames, "day").items():
            bars, _ = plain.decode_frames(feed, group)
            expected.append(
                dict(
                    feed=feed,
                    received_date=day,
                    frame_count=len(group),
                    barless_frames=len(group) - len({bar["frame_id"] for bar in bars}),
                    bars_decoded=len(bars),
                    bars_published=sum(bar["closed"] for bar in bars),
                )
            )
    assert_rows_equal(
        ingest.feed_counts(spark, data_dir), expected, "feed received_date"
    )


def test_open_candles(spark, data_dir):
    expected = plain.open_candles(read_rows(data_dir, "crypto_frames"))
    assert_rows_equal(
        ingest.stream_open_candles(spark, data_dir),
        expected,
        "symbol bar_interval bar_time",
        0,
    )


def test_published_backfill_round_trips(spark, data_dir):
    json_keys = {
        **plain.TEXT_FIELDS,
        **{name: name for name in (*plain.NUMERIC_FIELDS, "trades", "vwap", "closed")},
    }
    topics = {"stock": "raw.stocks", "crypto": "raw.crypto"}
    result = collect_rows(ingest.publish_backfill_bars(spark, data_dir))
    for row in result:
        fields = json.loads(row.pop("payload"))
        assert fields.keys() <= set(json_keys.values())
        row.update({name: fields.get(key) for name, key in json_keys.items()})
    expected = [
        {
            **row,
            "topic": topics[row["market"]],
            "message_key": "UNKNOWN" if row["symbol"] is None else row["symbol"],
        }
        for row in read_rows(data_dir, "backfill_bars")
        if row["market"] in topics
    ]
    assert_rows_equal(result, expected, "backfill_id", 0)


def test_rebuild_from_frames(spark, data_dir):
    sorted_bars = sorted(
        plain.enrich(expected_published_bars(data_dir, *FEEDS)),
        key=lambda bar: (bar["frame_id"], bar["item_index"]),
    )
    deduplicated = plain_series.deduplicate_arrivals(
        [{**bar, "bar_id": bar_id} for bar_id, bar in enumerate(sorted_bars)]
    )
    expected = plain_series.signals(
        max_row_per_key(deduplicated, "market symbol bar_time", "bar_id"),
        key="market symbol",
    )
    assert_rows_equal(
        ingest.rebuild_from_frames(spark, data_dir),
        expected,
        "market symbol bar_time signal_type",
    )


def test_live_chain(spark, data_dir):
    live = [
        {**bar, "origin": "live", "source_id": bar["frame_id"]}
        for bar in expected_published_bars(data_dir, *FEEDS)
    ]
    backfill = read_rows(data_dir, "backfill_bars")
    backfill = [
        row for row in backfill if row["market"] in FEEDS and row["symbol"] is not None
    ]
    backfill = [
        {**row, "origin": "backup", "source_id": row["backfill_id"], "item_index": 0}
        for row in backfill
    ]
    sorted_bars = sorted(
        live + backfill,
        key=lambda bar: (
            bar["origin"] == "backup",
            bar["source_id"],
            bar["item_index"],
        ),
    )
    deduplicated = plain_series.deduplicate_arrivals(
        [
            {**bar, "bar_id": bar_id}
            for bar_id, bar in enumerate(plain.enrich(sorted_bars))
        ]
    )
    expected = plain_series.signals(deduplicated, "bar_id", key="market symbol")
    assert_rows_equal(
        ingest.run_live_chain(spark, data_dir),
        expected,
        "market origin source_id item_index signal_type",
    )


def test_parse_raw_messages(spark, data_dir, messages):
    assert_rows_equal(
        processing.parse_raw_messages(spark, data_dir),
        plain.parse_messages(messages),
        "message_id",
        0,
    )


def test_message_contract(spark, data_dir, messages):
    expected = [
        row
        | dict(
            zip(("verdict", "missing_fields"), plain.validate_contract(row["payload"]))
        )
        for row in messages
    ]
    assert_rows_equal(
        processing.check_message_contract(spark, data_dir), expected, "message_id"
    )


def test_conform_messages(spark, data_dir, messages):
    assert_rows_equal(
        processing.conform_messages(spark, data_dir),
        plain.conform(messages),
        "message_id",
        0,
    )


def test_schema_drift(spark, data_dir, messages):
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    schema_fields = {
        *plain.TEXT_FIELDS.values(),
        *plain.NUMERIC_FIELDS,
        "trades",
        "vwap",
        "closed",
    }
    observed_fields = [
        {
            **message,
            "field_name": key,
            "json_type": json_types.get(type(value), "null"),
            "in_schema": key in schema_fields,
        }
        for message, fields in plain.parse_json_objects(messages)
        for key, value in fields.items()
    ]
    expected = [
        {
            **group[0],
            "message_count": len(group),
            "first_seen": group[0]["broker_time"],
            "last_seen": group[-1]["broker_time"],
        }
        for group in group_rows(
            observed_fields, "topic field_name json_type", "broker_time"
        ).values()
    ]
    assert_rows_equal(
        processing.message_schema_drift(spark, data_dir),
        expected,
        "topic field_name json_type",
    )


def test_routing_counts(spark, data_dir, messages):
    counts = Counter()
    for bar in plain.enrich(plain.parse_messages(messages)):
        counts.update(
            [
                ("total", None, None),
                ("topic", bar["topic"], None),
                ("topic_market", bar["topic"], bar["market"]),
            ]
        )
    expected = [
        dict(zip(("grain", "topic", "market"), key), bar_count=count)
        for key, count in counts.items()
    ]
    assert_rows_equal(
        processing.routing_counts(spark, data_dir), expected, "grain topic market"
    )


def test_bar_table(spark, data_dir, messages):
    assert_rows_equal(
        processing.process_raw_stream(spark, data_dir),
        plain.expected_stored_bars(messages),
        "message_id",
        0,
    )


def test_every_message_is_stored_or_quarantined(spark, data_dir, messages):
    stored_ids = {bar["message_id"] for bar in plain.expected_stored_bars(messages)}
    result = processing.quarantine_messages(spark, data_dir)
    assert_rows_equal(
        result.drop("reject_reason"),
        [row for row in messages if row["message_id"] not in stored_ids],
        "message_id",
    )
    invalid_time_ids = {
        bar["message_id"] for bar in plain.enrich(plain.parse_messages(messages))
    } - stored_ids
    for row in collect_rows(result):
        assert (row["reject_reason"] == "not_object") != isinstance(
            plain.load(row["payload"]), dict
        )
        assert (row["reject_reason"] == "bad_time") == (
            row["message_id"] in invalid_time_ids
        )


def test_every_message_is_accounted_for_across_all_outputs(spark, data_dir, messages):
    result = processing.process_and_archive_stream(spark, data_dir)
    stored_bars = plain.expected_stored_bars(messages)
    expected_by_id = {
        row["message_id"]: dict.fromkeys(result.columns)
        | {"message_id": row["message_id"]}
        for row in messages
    }
    for bar in plain.enrich(plain.parse_messages(messages)):
        expected_by_id[bar["message_id"]]["clean_topic"] = bar["topic"]
    for bar in stored_bars:
        expected_by_id[bar["message_id"]].update(
            symbol=bar["symbol"], bar_time=bar["bar_time"]
        )
    for bar in max_row_per_key(stored_bars, "symbol bar_time", "message_id"):
        expected_by_id[bar["message_id"]].update(
            archive_market=bar["market"] or None, archive_date=bar["bar_time"].date()
        )
    for row in collect_rows(processing.quarantine_messages(spark, data_dir)):
        expected_by_id[row["message_id"]]["reject_reason"] = row["reject_reason"]
    assert_rows_equal(result, list(expected_by_id.values()), "message_id")


def test_clean_topics(spark, data_dir, messages):
    def truncate_to_millis(timestamp):
        return timestamp.replace(microsecond=timestamp.microsecond // 1000 * 1000)

    bars = plain.enrich(plain.parse_messages(messages))
    expected = [
        {
            **bar,
            "message_key": bar["symbol"],
            "broker_time": truncate_to_millis(bar["broker_time"]),
        }
        for bar in bars
    ]
    assert_rows_equal(
        processing.publish_clean_topics(spark, data_dir), expected, "message_id", 0
    )


def test_archive_stream(spark, data_dir, messages):
    bars = [
        {
            **bar,
            "market": bar["market"] or None,
            **{
                part: getattr(bar["bar_time"], part)
                for part in ("year", "month", "day")
            },
        }
        for bar in plain.expected_stored_bars(messages)
    ]
    expected = [
        {
            **group[0],
            "bar_count": len(group),
            "symbol_count": len({bar["symbol"] for bar in group}),
            "bullish_count": sum(bar["is_bullish"] for bar in group),
            "first_time": group[0]["bar_time"],
            "last_time": group[-1]["bar_time"],
        }
        for group in group_rows(bars, "market year month day", "bar_time").values()
    ]
    assert_rows_equal(
        processing.archive_bar_stream(spark, data_dir),
        expected,
        "market year month day",
    )


def test_upserted_bars(spark, data_dir, messages):
    expected = max_row_per_key(
        plain.expected_stored_bars(messages), "symbol bar_time", "message_id"
    )
    assert_rows_equal(
        processing.stream_upsert_bars(spark, data_dir), expected, "symbol bar_time", 0
    )


def test_market_counts(spark, data_dir, messages):
    expected = max_row_per_key(
        plain.parse_messages(messages), "market", "message_id", "bar_count"
    )
    assert_rows_equal(
        processing.stream_market_counts(spark, data_dir), expected, "market"
    )


def test_feed_sessions(spark, data_dir, messages):
    assert_rows_equal(
        processing.stream_feed_sessions(spark, data_dir),
        plain.sessions(messages),
        "topic message_key first_time",
    )


def test_price_board(spark, data_dir, messages):
    assert_rows_equal(
        processing.stream_live_prices(spark, data_dir),
        plain.price_board(messages),
        "topic symbol",
        0,
    )
