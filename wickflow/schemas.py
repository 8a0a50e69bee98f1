"""Explicit schemas for the inputs and stored tables. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()

OHLC = ("open", "high", "low", "close")
OHLCV = (*OHLC, "volume")
BAR_NUMBERS = (*OHLC, "price", "volume")
CANDLE_SIZES = ("price_range", "body_size", "upper_shadow", "lower_shadow")

BAR_KEY = ("symbol", "bar_time")
SIGNAL_KEY = (*BAR_KEY, "signal_type")


def struct(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def double_fields(*names: str) -> dict[str, DataType]:
    """Map each column name to the double type, for unpacking into :func:`struct`."""
    return dict.fromkeys(names, DOUBLE)


FRAMES = struct(frame_id=LONG, received_at=TIMESTAMP, payload=STRING)

RAW_MESSAGES = struct(
    message_id=LONG,
    topic=STRING,
    topic_partition=INT,
    topic_offset=LONG,
    broker_time=TIMESTAMP,
    message_key=STRING,
    payload=STRING,
)

# Message lineage: the source feed (``live`` or ``backup``), the ID in that feed, and the index within the frame.
LINEAGE_FIELDS = dict(origin=STRING, source_id=LONG, item_index=INT)

# Message envelope shared by all topics.
ENVELOPE = struct(
    message_id=LONG,
    broker_time=TIMESTAMP,
    message_key=STRING,
    payload=STRING,
    topic=STRING,
    **LINEAGE_FIELDS,
)

BAR_HISTORY = struct(
    bar_id=LONG,
    received_at=TIMESTAMP,
    bar_time=TIMESTAMP,
    symbol=STRING,
    market=STRING,
    **double_fields(*BAR_NUMBERS),
    trades=INT,
    vwap=DOUBLE,
    bar_interval=STRING,
)

# A raw bar from a feed, with its start time still an unparsed string.
RAW_BAR_FIELDS = dict(
    symbol=STRING,
    market=STRING,
    time_text=STRING,
    **double_fields(*BAR_NUMBERS),
    trades=INT,
    vwap=DOUBLE,
    closed=BOOLEAN,
    bar_interval=STRING,
)

CANDLE_FEATURE_FIELDS = dict(**double_fields(*CANDLE_SIZES), is_bullish=BOOLEAN)

BACKFILL_BARS = struct(backfill_id=LONG, fetched_at=TIMESTAMP, **RAW_BAR_FIELDS)

WATCHLISTS = struct(entry_id=LONG, watchlist_id=LONG, symbol=STRING)

DASHBOARD_REQUESTS = struct(
    request_id=LONG,
    requested_at=TIMESTAMP,
    symbol=STRING,
    bar_limit=INT,
    signal_limit=INT,
)

BAR_REVIEWS = struct(
    review_id=LONG,
    reviewed_at=TIMESTAMP,
    symbol=STRING,
    bar_time=TIMESTAMP,
    is_fraud=BOOLEAN,
)

ENRICHED_BAR_FIELDS = dict(
    bar_time=TIMESTAMP,
    symbol=STRING,
    market=STRING,
    **double_fields(*BAR_NUMBERS),
    trades=INT,
    vwap=DOUBLE,
    **CANDLE_FEATURE_FIELDS,
    bar_interval=STRING,
)

BAR_TABLE = struct(
    message_id=LONG, broker_time=TIMESTAMP, **ENRICHED_BAR_FIELDS, **LINEAGE_FIELDS
)

SIGNAL_FIELDS = dict(
    symbol=STRING,
    bar_time=TIMESTAMP,
    market=STRING,
    signal_type=STRING,
    direction=STRING,
    confidence=DOUBLE,
    predicted_price=DOUBLE,
    details=STRING,
)

SIGNAL_TABLE = struct(**SIGNAL_FIELDS)
# Includes bar_id because the streaming job scores every version of a bar.
LIVE_SIGNALS = struct(bar_id=LONG, **SIGNAL_FIELDS)

INPUT_TABLES = {
    "stock_frames": FRAMES,
    "crypto_frames": FRAMES,
    "raw_messages": RAW_MESSAGES,
    "bar_history": BAR_HISTORY,
    "backfill_bars": BACKFILL_BARS,
    "watchlists": WATCHLISTS,
    "dashboard_requests": DASHBOARD_REQUESTS,
    "bar_reviews": BAR_REVIEWS,
}
