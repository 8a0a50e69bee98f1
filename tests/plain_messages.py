"""Pure-Python, row-by-row reference implementation of message processing, used to verify the Spark operators."""

import datetime as dt
import json
import math
import re

from tests.support import UTC, max_row_per_key

NOT_JSON = object()
NUMERIC_FIELDS = ("open", "high", "low", "close", "price", "volume")
TEXT_FIELDS = {
    "symbol": "symbol",
    "market": "market",
    "time_text": "timestamp",
    "bar_interval": "interval",
}
CANDLE_SIZE_FIELDS = ("price_range", "body_size", "upper_shadow", "lower_shadow")


def load(payload):
    try:
        return json.loads(payload)
    except (TypeError, ValueError):
        return NOT_JSON


def require_type(value, *types):
    if type(value) not in types:
        raise ValueError(value)
    return value


def loose_number(value):
    if isinstance(value, str) and re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value, re.ASCII
    ):
        return float(value)
    return float(require_type(value, int, float))


def coerce_count(value):
    count = value if type(value) is int else int(loose_number(value))
    if not -(2**63) <= count < 2**63:
        raise ValueError(value)
    return count


def _decode_bar_or_reject(fields, required_keys, market, extract_fields):
    if not isinstance(fields, dict) or any(key not in fields for key in required_keys):
        return "missing_key"
    try:
        numeric_values = {
            name: loose_number(fields[key])
            for name, key in zip(NUMERIC_FIELDS, "ohlccv")
        }
        bar = {**numeric_values, "market": market, **extract_fields(fields)}
    except (ValueError, OverflowError):
        return "bad_value"
    return bar | {
        "topic": "raw.stocks" if market == "stock" else "raw.crypto",
        "message_key": bar["symbol"],
    }


def _extract_stock_fields(item):
    return dict(
        symbol=require_type(item["S"], str),
        time_text=require_type(item["t"], str),
        trades=coerce_count(item.get("n", 0)),
        vwap=loose_number(item.get("vw", 0)),
        closed=True,
        bar_interval="1Min",
    )


def _extract_crypto_fields(candle):
    start = dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(
        milliseconds=require_type(candle["t"], int)
    )
    return dict(
        symbol=require_type(candle["s"], str),
        time_text=start.isoformat(),
        trades=coerce_count(candle["n"]),
        vwap=None,
        closed=require_type(candle["x"], bool),
        bar_interval=require_type(candle["i"], str),
    )


def _decode_frame(feed, payload):
    value = load(payload)
    if not isinstance(value, list if feed == "stock" else dict):
        yield -1, "not_json" if value is NOT_JSON else "wrong_shape"
    elif feed == "stock":
        for index, item in enumerate(value):
            if not isinstance(item, dict):
                yield index, "wrong_shape"
            elif item.get("T") == "b":
                yield index, _decode_bar_or_reject(
                    item, "Stohlcv", feed, _extract_stock_fields
                )
    elif isinstance(value.get("data"), dict) and value["data"].get("e") == "kline":
        yield -1, _decode_bar_or_reject(
            value["data"].get("k"), "stiohlcvnx", feed, _extract_crypto_fields
        )


def decode_frames(feed, frames):
    """Return the decoded bars, including those not yet closed, and the rejected records."""
    bars, rejects = [], []
    for frame in frames:
        for index, result in _decode_frame(feed, frame["payload"]):
            if isinstance(result, str):
                rejects.append(
                    {
                        **frame,
                        "feed": feed,
                        "item_index": index,
                        "reject_reason": result,
                    }
                )
            else:
                bars.append({**frame, "item_index": max(index, 0), **result})
    return bars, rejects


def parse_json_objects(messages):
    return [
        (message, fields)
        for message in messages
        if isinstance(fields := load(message["payload"]), dict)
    ]


def parse_messages(messages):
    def as_text(value):
        return (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )

    bars = []
    for message, fields in parse_json_objects(messages):
        bar = {name: as_text(fields.get(key)) for name, key in TEXT_FIELDS.items()}
        bar |= {
            name: (
                float(fields[name]) if type(fields.get(name)) in (int, float) else None
            )
            for name in (*NUMERIC_FIELDS, "vwap")
        }
        trades = fields.get("trades")
        closed = fields.get("closed")
        bar["trades"] = (
            trades if type(trades) is int and -(2**31) <= trades < 2**31 else None
        )
        bar["closed"] = closed if type(closed) is bool else None
        if bar["symbol"] is not None:
            bars.append({**message, **bar})
    return bars


def parse_timestamp(text):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?",
        text or "",
        re.ASCII,
    ):
        return None
    try:
        time = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    return time.astimezone(UTC) if time.tzinfo else time.replace(tzinfo=UTC)


def enrich(bars):
    """Return valid bars with candle features, their clean topic and ``bar_time`` (None if unparseable)."""
    enriched = []
    for bar in bars:
        open_, high, low, close, price, volume = values = [
            bar[name] for name in NUMERIC_FIELDS
        ]
        if None in values or any(map(math.isnan, values[:5])):
            continue
        body_top = max(open_, close)
        body_bottom = min(open_, close)
        is_consistent = (
            high >= low
            and high >= body_top - 1e-4
            and low <= body_bottom + 1e-4
            and abs(price - close) < 1e-4
        )
        if is_consistent and price > 0 and not volume <= 0:
            sizes = dict(
                zip(
                    CANDLE_SIZE_FIELDS,
                    (
                        high - low,
                        abs(close - open_),
                        high - body_top,
                        body_bottom - low,
                    ),
                )
            )
            topic = {"stock": "clean.stocks", "crypto": "clean.crypto"}.get(
                bar["market"], "unknown"
            )
            enriched.append(
                {
                    **bar,
                    **sizes,
                    "is_bullish": close > open_,
                    "topic": topic,
                    "bar_time": parse_timestamp(bar["time_text"]),
                }
            )
    return enriched


def expected_stored_bars(messages):
    return [bar for bar in enrich(parse_messages(messages)) if bar["bar_time"]]


def validate_contract(payload):
    fields = load(payload)
    if not isinstance(fields, dict):
        return "not_object", None
    if missing_fields := [
        key
        for key in ("symbol", "market", "timestamp", *NUMERIC_FIELDS, "interval")
        if key not in fields
    ]:
        return "missing_field", ",".join(missing_fields)
    has_required_strings = all(
        isinstance(fields[key], str) and fields[key] for key in ("symbol", "timestamp")
    )
    if not has_required_strings or any(
        type(fields[key]) not in (int, float) for key in NUMERIC_FIELDS
    ):
        return "wrong_type", None
    open_, high, low, close, price, volume = (fields[key] for key in NUMERIC_FIELDS)
    violations = {
        "high_below_low": high < low,
        "high_not_highest": high < open_ or high < close,
        "low_not_lowest": low > open_ or low > close,
        "negative_volume": volume < 0,
        "non_positive_price": price <= 0,
    }
    return (
        next((name for name, is_violated in violations.items() if is_violated), "ok"),
        None,
    )


def conform(messages):
    def parse_integer(value):
        if loose_number(value) % 1:
            raise ValueError(value)
        return coerce_count(value)

    optional_field_parsers = {
        "trades": parse_integer,
        "is_bullish": lambda value: require_type(value, bool),
        **dict.fromkeys(("vwap", *CANDLE_SIZE_FIELDS), loose_number),
    }
    records = []
    for message, fields in parse_json_objects(messages):
        try:
            record = {
                name: require_type(fields.get(TEXT_FIELDS[name]), str)
                for name in ("symbol", "market", "time_text")
            }
            record |= {name: loose_number(fields.get(name)) for name in NUMERIC_FIELDS}
            record |= {
                name: None if fields.get(name) is None else parse(fields[name])
                for name, parse in optional_field_parsers.items()
            }
        except (ValueError, OverflowError):
            continue
        if not record["high"] < record["low"]:
            records.append({**message, **record})
    return records


def sessions(messages):
    all_sessions, active_sessions = [], {}
    for message in sorted(messages, key=lambda row: row["broker_time"]):
        key = (message["topic"], message["message_key"])
        time = message["broker_time"]
        if key not in active_sessions or time - active_sessions[key][
            "last_time"
        ] > dt.timedelta(minutes=5):
            active_sessions[key] = dict(
                topic=key[0], message_key=key[1], first_time=time, message_count=0
            )
            all_sessions.append(active_sessions[key])
        active_sessions[key].update(
            last_time=time, message_count=active_sessions[key]["message_count"] + 1
        )
    return all_sessions


def open_candles(frames):
    updates = [
        bar | {"bar_time": parse_timestamp(bar["time_text"])}
        for bar in decode_frames("crypto", frames)[0]
    ]
    return max_row_per_key(
        updates,
        "symbol bar_interval bar_time",
        "closed trades frame_id",
        "update_count",
    )


def price_board(messages):
    routed_bars = [
        bar for bar in expected_stored_bars(messages) if bar["topic"] != "unknown"
    ]
    return max_row_per_key(
        routed_bars, "topic symbol", "bar_time message_id", "bars_seen"
    )
