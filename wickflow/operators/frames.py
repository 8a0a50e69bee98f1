"""Decode text frames from the stock and crypto feeds into canonical bars.

Both decoders return *outcomes*: at least one row per frame, each a bar (``is_bar``), a rejected
record (``reject_reason``) or neither, such as a quote or a notice. A single pass therefore supports
publishing, quarantine and metrics. Reject reasons are ``not_json``, ``wrong_shape``, ``missing_key``
and ``bad_value``. Prices and timestamps are not validated here.
"""

import functools
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickflow.functions import json_tokens as js
from wickflow.functions.numbers import any_of
from wickflow.functions.times import (
    ISO_MILLIS_RANGE,
    in_trading_session,
    iso_text_of_millis,
    utc_date,
)
from wickflow.operators.messages import token
from wickflow.operators.quality import with_bar_time
from wickflow.operators.relational import with_columns_no_inline
from wickflow.schemas import RAW_BAR_FIELDS

WHOLE_FRAME_INDEX = -1

# Bar columns mapped to each feed's JSON keys. Only the stock feed has optional keys, which default to 0.
NUMBER_KEYS = {"open": "o", "high": "h", "low": "l", "close": "c", "volume": "v"}
STOCK_KEYS = {"symbol": "S", "time_text": "t", **NUMBER_KEYS}
OPTIONAL_STOCK_KEYS = {"trades": "n", "vwap": "vw"}
CRYPTO_KEYS = {
    "symbol": "s",
    "start": "t",
    "bar_interval": "i",
    **NUMBER_KEYS,
    "trades": "n",
    "closed": "x",
}


def decode_stock_frames(frames: DataFrame) -> DataFrame:
    """Return one outcome per item in each frame's JSON array. A malformed item does not affect the others."""
    is_unparseable = F.isnull("items")
    is_item = F.isnotnull("place")
    parsed_frames = with_columns_no_inline(
        frames, {"items": js.parse_array(F.col("payload"))}
    ).withColumns(
        {
            "fault": F.when(is_unparseable, _frame_reject_reason()),
            # Null out parsed payloads so the explode does not copy them to potentially hundreds of rows.
            "payload": F.when(is_unparseable, F.col("payload")),
        }
    )
    json_keys = {"kind": "T", **STOCK_KEYS, **OPTIONAL_STOCK_KEYS}
    parsed_items = with_columns_no_inline(
        parsed_frames.select("*", F.posexplode_outer("items").alias("place", "item")),
        {"tokens": js.select_members(js.as_object(F.col("item")), json_keys)},
    )
    classified = parsed_items.withColumns(
        {
            "item_index": F.coalesce("place", F.lit(WHOLE_FRAME_INDEX)),
            "fault": F.when(is_item & F.isnull("tokens"), "wrong_shape").otherwise(
                F.col("fault")
            ),
            "claims_bar": js.as_text(token("kind")).eqNullSafe("b"),
        }
    )

    def parse_optional_field(name: str, parser: Callable[[Column], Column]) -> Column:
        is_present = F.array_contains("tokens.keys", OPTIONAL_STOCK_KEYS[name])
        return F.when(is_present, parser(token(name))).otherwise(0)

    field_exprs = {
        "time_text": js.as_text(token("time_text")),
        "trades": parse_optional_field("trades", js.as_loose_count),
        "vwap": parse_optional_field("vwap", js.as_loose_number),
        "closed": F.lit(True),
        "bar_interval": F.lit("1Min"),
    }
    item_text = F.coalesce(js.as_text_or_json(F.col("item")), F.lit("null"))
    raw_text = F.when(is_item, item_text).otherwise(F.col("payload"))
    return _build_decode_outcomes(
        classified, "stock", STOCK_KEYS.values(), field_exprs, raw_text
    )


def decode_crypto_frames(frames: DataFrame) -> DataFrame:
    """Return one outcome per frame. In-progress candles are decoded as bars with ``closed`` set to false."""
    nested_exprs = {
        "root": js.select_members(js.parse_object(F.col("payload")), {"event": "data"}),
        "event": js.select_members(
            js.as_object(F.col("root.event")), {"kind": "e", "candle": "k"}
        ),
        "tokens": js.select_members(js.as_object(F.col("event.candle")), CRYPTO_KEYS),
    }
    for name, expr in nested_exprs.items():
        frames = with_columns_no_inline(frames, {name: expr})
    classified = frames.withColumns(
        {
            "item_index": F.lit(WHOLE_FRAME_INDEX),
            "fault": F.when(F.isnull("root"), _frame_reject_reason()),
            "claims_bar": js.as_text(F.col("event.kind")).eqNullSafe("kline"),
            "vwap": F.lit(None).cast("double"),
        }
    )
    start_millis = js.as_integer(token("start"))
    field_exprs = {
        "time_text": F.when(
            start_millis.between(*ISO_MILLIS_RANGE), iso_text_of_millis(start_millis)
        ),
        "trades": js.as_loose_count(token("trades")),
        "closed": js.as_boolean(token("closed")),
        "bar_interval": js.as_text(token("bar_interval")),
    }
    return _build_decode_outcomes(
        classified, "crypto", CRYPTO_KEYS.values(), field_exprs, F.col("payload")
    )


def decode_feeds(frames_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """Decode the given feeds (``stock``, ``crypto`` or both) and union their outcomes."""
    decoders = {"stock": decode_stock_frames, "crypto": decode_crypto_frames}
    outcomes = (decoders[feed](frames) for feed, frames in frames_by_feed.items())
    return functools.reduce(DataFrame.unionByName, outcomes)


def _frame_reject_reason() -> Column:
    return F.when(js.is_valid(F.col("payload")), "wrong_shape").otherwise("not_json")


def _build_decode_outcomes(
    items: DataFrame,
    feed: str,
    required_keys: Iterable[str],
    field_exprs: Mapping[str, Column],
    raw_text: Column,
) -> DataFrame:
    numeric_exprs = {name: js.as_loose_number(token(name)) for name in NUMBER_KEYS}
    field_exprs = {
        "symbol": js.as_text(token("symbol")),
        **numeric_exprs,
        **field_exprs,
    }
    is_bar_type = F.col("claims_bar")
    has_required_keys = (
        F.array_size(js.missing_keys(F.col("tokens"), required_keys)) == 0
    )
    is_invalid = is_bar_type & any_of(F.isnull(name) for name in field_exprs)
    reason = F.coalesce(
        "fault",
        F.when(
            is_invalid, F.when(has_required_keys, "bad_value").otherwise("missing_key")
        ),
    )
    return (
        with_columns_no_inline(items, field_exprs)
        .withColumns(
            {"reject_reason": reason, "market": F.lit(feed), "price": F.col("close")}
        )
        .select(
            F.lit(feed).alias("feed"),
            "frame_id",
            "item_index",
            "received_at",
            (is_bar_type & ~is_invalid).alias("is_bar"),
            "reject_reason",
            F.when(F.isnotnull("reject_reason"), raw_text).alias("rejected_text"),
            *RAW_BAR_FIELDS,
        )
    )


def filter_market_hours(outcomes: DataFrame, timezone: str) -> DataFrame:
    """Clear ``is_bar`` for stock bars outside regular trading hours; reject those with invalid times as ``bad_time``."""
    is_stock_bar = F.col("is_bar") & (F.col("feed") == "stock")
    has_invalid_time = is_stock_bar & F.isnull("bar_time")
    column_updates = {
        "reject_reason": F.when(has_invalid_time, "bad_time").otherwise(
            F.col("reject_reason")
        ),
        "rejected_text": F.when(
            has_invalid_time, F.to_json(F.struct(*RAW_BAR_FIELDS))
        ).otherwise(F.col("rejected_text")),
        "is_bar": F.col("is_bar")
        & (~is_stock_bar | in_trading_session("bar_time", timezone).eqNullSafe(True)),
    }
    return with_bar_time(outcomes).withColumns(column_updates).drop("bar_time")


def decoded_bars(outcomes: DataFrame, *, emit_open: bool = False) -> DataFrame:
    """Return the decoded bars, including in-progress candles only if ``emit_open`` is set."""
    bars = outcomes.where(F.col("is_bar") & (F.col("closed") | F.lit(emit_open)))
    return bars.select(
        "frame_id",
        F.greatest("item_index", F.lit(0)).alias("item_index"),
        "received_at",
        *RAW_BAR_FIELDS,
    )


def rejected_frames(outcomes: DataFrame) -> DataFrame:
    """Return the frames and items that failed to decode, with their reject reason and text."""
    rejects = outcomes.where(F.col("reject_reason").isNotNull())
    return rejects.select(
        "feed",
        "frame_id",
        "item_index",
        "reject_reason",
        "received_at",
        "rejected_text",
    )


def feed_counts(outcomes: DataFrame) -> DataFrame:
    """Count received frames, decoded bars and publishable bars per feed and UTC arrival date."""
    frame_counts = outcomes.groupBy(
        "feed", utc_date("received_at").alias("received_date"), "frame_id"
    ).agg(
        F.count_if("is_bar").alias("decoded"),
        F.count_if(F.col("is_bar") & F.col("closed")).alias("published"),
    )
    return frame_counts.groupBy("feed", "received_date").agg(
        F.count("*").alias("frame_count"),
        F.count_if(F.col("decoded") == 0).alias("barless_frames"),
        F.sum("decoded").alias("bars_decoded"),
        F.sum("published").alias("bars_published"),
    )
