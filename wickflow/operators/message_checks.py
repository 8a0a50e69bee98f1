"""Message schema checks: strict contract validation, lenient type coercion and schema drift profiling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickflow.functions import json_tokens as js
from wickflow.functions.numbers import all_of, any_of, less_than
from wickflow.operators.messages import token, wire_key, with_tokens
from wickflow.operators.relational import with_columns_no_inline
from wickflow.schemas import BAR_NUMBERS, CANDLE_SIZES, RAW_BAR_FIELDS

_REQUIRED_STRING_FIELDS = ("symbol", "market", "time_text")


def check_contract(messages: DataFrame) -> DataFrame:
    """Return a ``verdict`` per message: its first structure, type or price violation, or ``ok``.

    Unlike bar validation, this applies no price tolerance and accepts zero volume and NaN.
    """
    required = (*_REQUIRED_STRING_FIELDS, *BAR_NUMBERS, "bar_interval")
    values = {name: js.as_number(token(name)) for name in BAR_NUMBERS}
    values |= {
        name: F.nullif(js.as_text(token(name)), F.lit(""))
        for name in ("symbol", "time_text")
    }
    missing_keys = F.array_join(
        js.missing_keys(F.col("tokens"), map(wire_key, required)), ","
    )
    parsed = with_columns_no_inline(
        with_tokens(messages, values), {**values, "absent": missing_keys}
    )

    open_, high, low, close, price, volume = (F.col(name) for name in BAR_NUMBERS)
    verdict = (
        F.when(F.isnull("tokens"), "not_object")
        .when(F.col("absent") != "", "missing_field")
        .when(any_of(F.isnull(name) for name in values), "wrong_type")
        .when(less_than(high, low), "high_below_low")
        .when(less_than(high, open_) | less_than(high, close), "high_not_highest")
        .when(less_than(open_, low) | less_than(close, low), "low_not_lowest")
        .when(volume < 0, "negative_volume")
        .when(price <= 0, "non_positive_price")
        .otherwise("ok")
    )
    missing_fields = F.nullif("absent", F.lit("")).alias("missing_fields")
    return parsed.select(
        "message_id", "topic", verdict.alias("verdict"), missing_fields
    )


def conform(messages: DataFrame) -> DataFrame:
    """Coerce messages to typed records, accepting quoted numbers, and drop those that do not conform.

    An optional field may be missing or null, but must otherwise parse. The high must not be below the low.
    """
    required = dict.fromkeys(_REQUIRED_STRING_FIELDS, js.as_text) | dict.fromkeys(
        BAR_NUMBERS, js.as_loose_number
    )
    optional = {
        "trades": _parse_integer,
        **dict.fromkeys(("vwap", *CANDLE_SIZES), js.as_loose_number),
        "is_bullish": js.as_boolean,
    }
    parsers = required | optional
    values = {name: parse(token(name)) for name, parse in parsers.items()}
    typed = with_columns_no_inline(with_tokens(messages, parsers), values)
    return typed.where(
        all_of(F.isnotnull(name) for name in required)
        & all_of(F.isnotnull(name) | token(name).isNull() for name in optional)
        & ~less_than(F.col("high"), F.col("low"))
    ).select("message_id", *parsers)


def _parse_integer(token: Column) -> Column:
    return F.when(js.as_loose_number(token) % 1 == 0, js.as_loose_count(token))


def schema_drift(messages: DataFrame) -> DataFrame:
    """Return message counts and first/last seen times per topic, top-level key and JSON type."""
    members = F.col("members")
    parsed = with_columns_no_inline(
        messages, {"members": js.parse_object(F.col("payload"))}
    )
    fields = parsed.withColumn(
        "field_name", F.explode(F.array_distinct(members["keys"]))
    )
    return fields.groupBy(
        "topic",
        "field_name",
        js.json_type(js.get_member(members, F.col("field_name"))).alias("json_type"),
        F.col("field_name").isin(*map(wire_key, RAW_BAR_FIELDS)).alias("in_schema"),
    ).agg(
        F.count("*").alias("message_count"),
        F.min("broker_time").alias("first_seen"),
        F.max("broker_time").alias("last_seen"),
    )
