"""Small input tables of edge-case rows. All data, including the corrupted text, is synthetic test data."""

import datetime as dt
import json
import math
import random

from tests.support import UTC, write_tables

HOT_SYMBOL = "HOTUSD"
# These two symbols sort in opposite orders by code point and by UTF-16 code unit.
CONSTANT, SHORT = "\U0001f4c8", "\uff21"
LONG_SYMBOL = "L" * 300
SYMBOLS = [
    "AAA",
    "aaa",
    "AAA ",
    "",
    "B/C.D",
    "STRASSE",
    "Ö星",
    CONSTANT,
    SHORT,
    LONG_SYMBOL,
]
BARS_PER_SEGMENT = {HOT_SYMBOL: 200, SHORT: 4, LONG_SYMBOL: 1}
# Segments start just before a Friday market close, the holdout period, and the end of daylight saving time.
SEGMENT_START_TIMES = [
    dt.datetime(2026, 1, 30, 19, 40, tzinfo=UTC),
    dt.datetime(2026, 1, 31, 23, 20, tzinfo=UTC),
    dt.datetime(2025, 11, 2, 5, 40, tzinfo=UTC),
]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -1.0]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2026-02-30T10:00:00Z",
    "2026-01-30 19:45:00",
    "2026-01-30T24:00:00",
    "2026-01-30",
]
EDGE_CASE_VALUES = [
    *(
        None,
        True,
        False,
        0,
        -3,
        7.9,
        12.0,
        2**31,
        2**63,
        1e300,
        math.nan,
        math.inf,
        -math.inf,
    ),
    *(
        "",
        "12",
        "-1.5",
        "1e3",
        "1,5",
        "NaN",
        "Infinity",
        "true",
        "null",
        "'",
        'a"b\\',
        "{}",
        "1d",
        "é\n",
    ),
    *([], [1.5, "x"], {}, {"symbol": "IN", "n": [math.nan]}),
]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    " ",
    "ping",
    "null",
    "7",
    '"text"',
    "[]",
    "{}",
    "[1,",
    "{'a': 1}",
    "[[]]",
    '{"a":"\\q"}',
]


def _generate_bar_segment(rng, symbol_index, symbol, start, market_returns):
    """Yield one symbol's bars from ``start``, with gaps and a positive, negative or zero market correlation."""
    step = dt.timedelta(seconds=20 if symbol == HOT_SYMBOL else 60)
    close = 10.0 ** (symbol_index % 5 - 1)
    for index in range(BARS_PER_SEGMENT.get(symbol, 70)):
        time, open_ = start + index * step, close
        if symbol != CONSTANT:
            market_component = market_returns[(time - start).seconds // 60] * (
                symbol_index % 3 - 1
            )
            close = round(close * (1 + market_component + rng.gauss(0, 0.002)), 6)
        if rng.random() < 0.06 or 40 < index < 40 + symbol_index:
            continue
        wick = (
            0
            if symbol == CONSTANT
            else close * rng.choice([0, 0.001, 0.001, 0.002, 0.03])
        )
        # Include delays at and just beyond the streaming jobs' lateness thresholds.
        delay = rng.choice([61] * 20 + [-5, 600, 601, 3600, 3601, 100_000])
        # Spike the volume every 50 bars to trigger consecutive anomalies.
        volume_multiplier = 4.0 ** max(index % 50 - 44, 0)
        yield dict(
            received_at=time + dt.timedelta(seconds=delay),
            bar_time=time + dt.timedelta(microseconds=rng.choice([0] * 30 + [1])),
            symbol=symbol,
            market=rng.choice(
                ["stock" if symbol_index % 2 else "crypto"] * 60
                + [None, "", "Crypto", "a/ö"]
            ),
            open=open_,
            high=max(open_, close) + wick,
            low=min(open_, close) - wick * rng.random(),
            close=close,
            price=close,
            volume=rng.choice([0, 5, 8, 10, 12.5, 90]) * volume_multiplier,
            trades=rng.choice([None, 0, 3, 9, 2**31 - 1]),
            vwap=rng.choice([None, math.nan, close]),
            bar_interval=rng.choice(["1m"] * 8 + ["1s", None]),
        )


def _generate_bar_history(rng):
    """Generate bars for all symbols, plus corrections and duplicates that are each skewed toward a single bar."""
    rows, market_returns = [], [rng.gauss(0, 0.004) for _ in range(400)]
    for symbol_index, symbol in enumerate([HOT_SYMBOL, *SYMBOLS]):
        for start in SEGMENT_START_TIMES[: 3 if symbol_index < 2 else 2]:
            rows += _generate_bar_segment(
                rng, symbol_index, symbol, start, market_returns
            )
    overrides = [
        {},
        {"close": 0.0},
        {"open": -1.0},
        {"volume": math.nan},
        {"high": math.inf},
        {"bar_time": None},
    ]
    overrides += [{"market": "otc"}, {"market": "stock"}, {"volume": 77.0}]
    for row in rng.sample(rows, 150) + [rows[100]] * 60:
        corrected_at = row["received_at"] + dt.timedelta(
            seconds=rng.choice([0, 30, 500, 90_000])
        )
        rows.append({**row, "received_at": corrected_at, **rng.choice(overrides)})
    rows.sort(key=lambda row: row["received_at"])
    rows_with_ids = [
        {"bar_id": 7 * index - 50, **row} for index, row in enumerate(rows)
    ]
    return sorted(
        rows_with_ids + rng.sample(rows_with_ids, 80) + [rows_with_ids[300]] * 200,
        key=lambda row: row["bar_id"],
    )


def _format_time_randomly(rng, time):
    zone = dt.timezone(dt.timedelta(minutes=rng.choice([0, 330, -240])))
    naive_time = time.replace(tzinfo=None)
    return rng.choice(
        [
            time.astimezone(zone).isoformat(),
            naive_time.isoformat(),
            naive_time.isoformat("T", "microseconds") + "9Z",
        ]
    )


def _make_raw_bar(rng, row):
    time = row["bar_time"] + dt.timedelta(minutes=rng.choice([0, 0, 0, 1, -3]))
    raw_bar = {
        name: value
        for name, value in row.items()
        if name not in ("bar_id", "received_at", "bar_time")
    }
    raw_bar |= {
        "time_text": _format_time_randomly(rng, time),
        "closed": rng.choice([True] * 6 + [None, False]),
    }
    name = rng.choice(["open", "high", "low", "close", "price", "volume"])
    overrides = [
        {name: rng.choice(EDGE_CASE_NUMBERS)},
        {name: raw_bar[name] + rng.choice([5e-5, -5e-5, 2e-4, -2e-4])},
    ]
    return raw_bar | rng.choice(
        [{}] * 8
        + 2 * overrides
        + [{"time_text": rng.choice(EDGE_CASE_TIMESTAMPS)}, {"symbol": None}]
    )


def _corrupt_fields(rng, fields, rate=0.25):
    fields = dict(fields)
    if rng.random() < rate:
        name = rng.choice(list(fields))
        random_draw = rng.random()
        value = fields.pop(name)
        if random_draw < 0.75:
            fields[name] = rng.choice(EDGE_CASE_VALUES)
        elif random_draw < 0.85:
            fields[name.swapcase()] = value
    return fields


def _make_payload(rng, value):
    text = json.dumps(
        value,
        ensure_ascii=rng.random() < 0.5,
        separators=rng.choice([(",", ":"), (" ,\n", " : ")]),
    )
    malformed_payloads = [
        text[: rng.randrange(len(text))],
        text + " x",
        f"{text},{text}",
        f"[{text}]",
        text + "]",
    ]
    duplicate_key_payload = text.replace(
        "{", '{"close":"early","c":"early","data":1,', 1
    )
    return rng.choice(
        [text] * 50
        + malformed_payloads
        + [duplicate_key_payload] * 2
        + rng.sample(EDGE_CASE_PAYLOADS, 2)
    )


def _generate_raw_messages(rng, bars):
    rows = []
    offsets = {}
    time = SEGMENT_START_TIMES[0]
    for index, row in enumerate(bars):
        raw_bar = _make_raw_bar(rng, row)
        raw_bar["timestamp"], raw_bar["interval"] = raw_bar.pop(
            "time_text"
        ), raw_bar.pop("bar_interval")
        raw_bar |= rng.choice(
            [{}] * 6
            + [
                {"is_bullish": rng.choice(EDGE_CASE_VALUES)},
                {"body_size": rng.choice(EDGE_CASE_VALUES)},
            ]
        )
        topic_partition = (
            rng.choice(["raw.stocks", "raw.crypto"] * 8 + ["raw.other"]),
            rng.randrange(2),
        )
        offsets[topic_partition] = offsets.get(topic_partition, 5) + rng.choice(
            [1] * 12 + [0, 2, 40]
        )
        time += dt.timedelta(
            microseconds=rng.choice([0, 1, 1_234_567, 20e6, 20e6, 300e6, 300e6 + 1])
        )
        rows.append(
            dict(
                message_id=3 * index,
                topic=topic_partition[0],
                topic_partition=topic_partition[1],
                topic_offset=offsets[topic_partition],
                broker_time=time,
                message_key=rng.choice([raw_bar["symbol"], HOT_SYMBOL, None]),
                payload=_make_payload(rng, _corrupt_fields(rng, raw_bar)),
            )
        )
    return rows


def _abbreviate_ohlcv(row):
    return {name[0]: row[name] for name in ("open", "high", "low", "close", "volume")}


def _generate_stock_frames(rng, bars):
    items = []
    for row in bars:
        item = {
            "T": "b",
            "S": row["symbol"],
            "t": _format_time_randomly(rng, row["bar_time"]),
            **_abbreviate_ohlcv(row),
            "n": 4,
            "vw": 1.5,
        }
        items += [_corrupt_fields(rng, item)] + rng.choice(
            [[]] * 8 + [[{"T": "q"}], [rng.choice(EDGE_CASE_VALUES)], [item | {"v": 3}]]
        )
        if rng.random() < 0.4:
            yield row["received_at"], _make_payload(rng, items)
            items = []


def _generate_crypto_frames(rng, bars):
    for row in bars:
        start_ms = int(row["bar_time"].timestamp()) * 1000 + rng.choice([0] * 9 + [70])
        for is_final in rng.choice(
            [[True], [True], [False, True], [True, False], [False, False]]
        ):
            ohlcv = {
                key: f"{value:.8f}" for key, value in _abbreviate_ohlcv(row).items()
            }
            candle = {
                "s": row["symbol"],
                "t": start_ms,
                "T": 1,
                "i": "1m",
                **ohlcv,
                "n": rng.randrange(3),
                "x": is_final,
            }
            event = _corrupt_fields(
                rng, {"e": "kline", "E": 5, "k": _corrupt_fields(rng, candle)}, 0.08
            )
            yield row["received_at"], _make_payload(
                rng, _corrupt_fields(rng, {"data": event}, 0.03)
            )


def _frames(frames):
    return [
        dict(frame_id=2 * index, received_at=time, payload=text)
        for index, (time, text) in enumerate(frames)
    ]


def write_edge_case_tables(data_dir, seed=0):
    rng = random.Random(seed)
    history = _generate_bar_history(rng)
    timestamped_bars = [row for row in history if row["bar_time"]]

    def sample_bars(count):
        return sorted(
            rng.choices(timestamped_bars, k=count), key=lambda row: row["bar_id"]
        )

    fetch_offsets = [dt.timedelta(hours=hours) for hours in (-7, -6, 0, 1, 6, 6.0001)]
    fetches = sorted(
        (
            (row["received_at"] + rng.choice(fetch_offsets), row)
            for row in sample_bars(500)
        ),
        key=lambda fetch: fetch[0],
    )
    watchlist_symbols = [
        HOT_SYMBOL,
        HOT_SYMBOL.lower(),
        None,
        "straße",
        "NONE",
        *SYMBOLS,
    ]
    requests = [
        dict(
            requested_at=rng.choice(
                [
                    row["bar_time"],
                    row["received_at"],
                    row["bar_time"] - dt.timedelta(days=1),
                ]
            ),
            symbol=rng.choice([row["symbol"]] * 8 + [None, "NONE"]),
            bar_limit=rng.choice([None, -1, 0, 1, 2, 33, 2**31 - 1]),
            signal_limit=rng.choice([None, -1, 0, 1, 5, 700]),
        )
        for row in sample_bars(70)
    ]
    return write_tables(
        data_dir,
        bar_history=history,
        backfill_bars=[
            dict(backfill_id=index, fetched_at=time, **_make_raw_bar(rng, row))
            for index, (time, row) in enumerate(fetches)
        ],
        raw_messages=_generate_raw_messages(rng, sample_bars(1500)),
        stock_frames=_frames(_generate_stock_frames(rng, sample_bars(900))),
        crypto_frames=_frames(_generate_crypto_frames(rng, sample_bars(700))),
        watchlists=[
            dict(
                entry_id=index,
                watchlist_id=max(0, index // 3 - 12),
                symbol=rng.choice(watchlist_symbols),
            )
            for index in range(150)
        ],
        dashboard_requests=[
            dict(request_id=index, **row)
            for index, row in enumerate(requests + requests[:4] * 20)
        ],
        bar_reviews=[
            dict(
                review_id=index,
                reviewed_at=row["received_at"],
                **row,
                is_fraud=rng.choice([None, False, False, True]),
            )
            for index, row in enumerate(sample_bars(300))
        ],
    )
