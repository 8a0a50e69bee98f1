"""Encode, route and decode bars as keyed JSON messages for the raw and clean topics."""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickflow import schemas
from wickflow.functions import json_tokens as js
from wickflow.functions.candles import candle_features
from wickflow.functions.numbers import all_finite
from wickflow.operators import quality
from wickflow.operators.relational import with_columns_no_inline

UNKNOWN_KEY = "UNKNOWN"

# Columns whose payload key differs from the column name.
_WIRE_NAMES = {
    "time_text": "timestamp",
    "bar_interval": "interval",
    "broker_time": "kafka_timestamp",
}

_CLEAN_BAR_FIELDS = {
    "broker_time": schemas.TIMESTAMP,
    **schemas.RAW_BAR_FIELDS,
    **schemas.CANDLE_FEATURE_FIELDS,
}


@dataclass(frozen=True)
class TopicNames:
    """Raw and clean topic names per market. Valid bars of any other market are routed to ``fallback``."""

    raw_stock: str = "raw.stocks"
    raw_crypto: str = "raw.crypto"
    clean_stock: str = "clean.stocks"
    clean_crypto: str = "clean.crypto"
    fallback: str = "unknown"

    @property
    def raw(self) -> dict[str, str]:
        """The raw topic of each market."""
        return {"stock": self.raw_stock, "crypto": self.raw_crypto}

    @property
    def clean(self) -> dict[str, str]:
        """The clean topic of each market."""
        return {"stock": self.clean_stock, "crypto": self.clean_crypto}


def wire_key(column: str) -> str:
    """Return the payload key for a bar column."""
    return _WIRE_NAMES.get(column, column)


def with_tokens(messages: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add ``tokens``, a struct of the JSON tokens for ``columns``; null unless the payload is an object."""
    keys = {name: wire_key(name) for name in columns}
    return with_columns_no_inline(
        messages, {"tokens": js.select_members(js.parse_object(F.col("payload")), keys)}
    )


def token(column: str) -> Column:
    """Return the JSON token for a bar column. Requires the ``tokens`` column from :func:`with_tokens`."""
    return F.col(f"tokens.{column}")


def _decode(messages: DataFrame, columns: Collection[str]) -> DataFrame:
    payload_schema = schemas.struct(
        **{wire_key(name): schemas.RAW_BAR_FIELDS[name] for name in columns}
    )
    parsed = with_columns_no_inline(
        messages, {"bar": js.parse_record(F.col("payload"), payload_schema)}
    )
    fields = {name: F.col("bar")[wire_key(name)] for name in columns}
    return parsed.withColumns({**fields, "is_object": F.isnotnull("bar")}).drop("bar")


def parse_bars(
    messages: DataFrame, columns: Sequence[str] = tuple(schemas.RAW_BAR_FIELDS)
) -> DataFrame:
    """Decode raw messages, dropping those without a symbol. A type mismatch nulls only the affected field."""
    return (
        _decode(messages, columns).where(F.col("symbol").isNotNull()).drop("is_object")
    )


def screen_messages(messages: DataFrame) -> DataFrame:
    """Decode every raw message and validate it for storage, adding ``bar_time`` and ``reject_reason``.

    Only rejected messages keep their payload.
    """
    validated = quality.validate_bars(
        _decode(messages, schemas.RAW_BAR_FIELDS), quality.STORAGE_RULES
    )
    reason = F.when(F.col("is_object"), F.col("reject_reason")).otherwise("not_object")
    rejected_payload = F.when(F.col("reject_reason").isNotNull(), F.col("payload"))
    return validated.withColumns(
        {"reject_reason": reason, "payload": rejected_payload}
    ).drop("is_object")


def rejected_messages(validated: DataFrame) -> DataFrame:
    """Return the rejected messages with their full envelope and reject reason."""
    return quality.filter_rejected(validated).select(
        *schemas.ENVELOPE.names, "reject_reason"
    )


def bar_table_rows(validated: DataFrame) -> DataFrame:
    """Convert the accepted messages to rows of the bar table."""
    return (
        quality.filter_accepted(validated)
        .withColumns(candle_features())
        .select(*schemas.BAR_TABLE.names)
    )


def _topic_for_market(topics: dict[str, str]) -> Column:
    return F.coalesce(
        *(F.when(F.col("market") == market, topic) for market, topic in topics.items())
    )


def clean_topic(topics: TopicNames = TopicNames()) -> Column:
    """Return the clean topic for a bar's market, or the fallback topic."""
    return F.coalesce(_topic_for_market(topics.clean), F.lit(topics.fallback))


def _build_envelopes(bars: DataFrame, topic: Column, fields: dict) -> DataFrame:
    json_text = F.to_json(
        F.struct(*(F.col(name).alias(wire_key(name)) for name in fields)),
        {"timeZone": "UTC"},
    )
    # to_json quotes non-finite numbers; unquote them so a strict parser does not read them as strings.
    double_fields = [
        name for name, data_type in fields.items() if data_type == schemas.DOUBLE
    ]
    quoted_pattern = '("(?:' + "|".join(double_fields) + ')":)"(NaN|-?Infinity)"'
    payload = F.when(
        ~all_finite(*double_fields), F.regexp_replace(json_text, quoted_pattern, "$1$2")
    ).otherwise(json_text)
    key = F.coalesce("symbol", F.lit(UNKNOWN_KEY))
    return bars.withColumns(
        {"topic": topic, "message_key": key, "payload": payload}
    ).select(*schemas.ENVELOPE.names)


def to_raw_messages(
    bars: DataFrame, origin: str, topics: TopicNames = TopicNames()
) -> DataFrame:
    """Encode raw bars for their market's raw topic, dropping bars whose market has no topic.

    The input must include ``source_id``, ``item_index`` and ``broker_time``; the message id is
    assigned on publish. Null fields are omitted from the payload.
    """
    routable = bars.where(F.col("market").isin(*topics.raw))
    with_metadata = routable.withColumns(
        {"message_id": F.lit(None).cast("long"), "origin": F.lit(origin)}
    )
    return _build_envelopes(
        with_metadata, _topic_for_market(topics.raw), schemas.RAW_BAR_FIELDS
    )


def to_clean_messages(
    enriched: DataFrame, topics: TopicNames = TopicNames()
) -> DataFrame:
    """Encode enriched bars for the clean topics, preserving the raw message's id, broker time and lineage."""
    return _build_envelopes(enriched, clean_topic(topics), _CLEAN_BAR_FIELDS)


def _unpack_envelopes(messages: DataFrame, fields: dict) -> DataFrame:
    payload_schema = schemas.struct(
        **{wire_key(name): data_type for name, data_type in fields.items()}
    )
    bar = F.inline(F.array(F.from_json("payload", payload_schema))).alias(*fields)
    return messages.select(
        "message_id", *schemas.LINEAGE_FIELDS, "topic", "message_key", bar
    )


def from_published_messages(messages: DataFrame) -> DataFrame:
    """Decode raw messages written by :func:`to_raw_messages`, whose trade counts may need 64 bits."""
    return _unpack_envelopes(
        messages, {**schemas.RAW_BAR_FIELDS, "trades": schemas.LONG}
    )


def from_clean_messages(
    messages: DataFrame, without: Collection[str] = ()
) -> DataFrame:
    """Decode messages from the clean topics into enriched bars. The columns in ``without`` are not parsed."""
    return _unpack_envelopes(
        messages,
        {
            name: data_type
            for name, data_type in _CLEAN_BAR_FIELDS.items()
            if name not in without
        },
    )


def market_counts(messages: DataFrame) -> DataFrame:
    """Count the parsed bars per market, before any cleaning."""
    return (
        parse_bars(messages, ("symbol", "market"))
        .groupBy("market")
        .agg(F.count("*").alias("bar_count"))
    )


def routing_counts(messages: DataFrame) -> DataFrame:
    """Count the valid bars in raw messages: in total, per clean topic, and per topic and market."""
    counts = (
        quality.validate(parse_bars(messages))
        .groupBy(clean_topic().alias("topic"), "market")
        .count()
    )
    # A rollup over empty input has no grand total, so add a placeholder row with a zero count.
    zero_count_row = messages.sparkSession.range(1, numPartitions=1).select(
        F.col("id").alias("count")
    )
    grain = F.when(F.grouping("topic") == 1, "total").when(
        F.grouping("market") == 1, "topic"
    )
    return (
        counts.unionByName(zero_count_row, allowMissingColumns=True)
        .rollup("topic", "market")
        .agg(
            grain.otherwise("topic_market").alias("grain"),
            F.sum("count").alias("bar_count"),
        )
        .where((F.col("bar_count") > 0) | (F.col("grain") == "total"))
        .select("grain", "topic", "market", "bar_count")
    )
