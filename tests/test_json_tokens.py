"""Fuzz the strict JSON parser against Python's parser using randomly corrupted synthetic documents."""

import json
import random

from pyspark.sql import functions as F

from tests.odd_tables import EDGE_CASE_PAYLOADS, EDGE_CASE_VALUES
from tests.plain_messages import NOT_JSON, decode_frames, load
from tests.support import assert_rows_equal, to_dataframe
from wickflow import schemas
from wickflow.functions import json_tokens as js
from wickflow.operators import frames

MALFORMED_PAYLOADS = [
    '{"a":1},{"end":"end"}]',
    '[1],["end"]]',
    '1],["end"]]',
    "1],[2",
    '{"a":"x":1}',
    '{"a" "b"}',
    '{"a":1,}',
]
MALFORMED_PAYLOADS += [
    '{"a":1}]}',
    '{"a":1}],"b":[2',
    '{"a":"\\u004eaN"}',
    '{"a":"+INF"}',
    '{"a":1,"a":"x"}',
    '{"a":1},{"a":2}',
]


def corrupt_text(rng, text):
    for _ in range(rng.randrange(3)):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", *"\"\\{}[]:, '1"])
            + text[position + rng.randrange(2) :]
        )
    return text


def generate_corrupted_documents(count):
    rng = random.Random(0)
    for _ in range(count):
        values = rng.choices(EDGE_CASE_VALUES, k=3)
        text = json.dumps(
            rng.choice(
                [
                    dict(zip(rng.sample(["a", "A", 'q":"', "b"], 3), values)),
                    values,
                    values[0],
                ]
            )
        )
        yield corrupt_text(rng, text)


def test_corrupted_crypto_frame_decoding_matches_reference(spark):
    rng = random.Random(0)
    candle = dict(
        s="AAA",
        t=60_000,
        T=1,
        i="1m",
        o="1.5",
        h=2,
        l="1",
        c=1.25,
        v="3",
        V="x",
        n=4,
        x=True,
    )
    text = json.dumps({"stream": "a", "data": {"e": "kline", "E": 5, "k": candle}})
    raw_frames = [
        dict(frame_id=frame_id, payload=corrupt_text(rng, text))
        for frame_id in range(30_000)
    ]
    decoded = frames.decode_crypto_frames(
        to_dataframe(spark, raw_frames, schemas.FRAMES)
    )
    bars, rejects = decode_frames("crypto", raw_frames)
    assert_rows_equal(
        frames.decoded_bars(decoded, emit_open=True).drop("received_at"),
        bars,
        "frame_id",
        0,
    )
    assert_rows_equal(
        frames.rejected_frames(decoded).select("frame_id", "reject_reason"),
        rejects,
        "frame_id",
    )


def test_non_string_values_in_string_field_are_read_as_json_text(spark):
    values = [
        "7",
        "1.50",
        "1767226440.5",
        "1e+300",
        "-0.0",
        "NaN",
        "true",
        '[1,"x"]',
        '{"a":2}',
    ]
    payloads = spark.createDataFrame(
        [(f'{{"a": {value}, "b": {{"a": 3.25}}}}',) for value in values],
        "payload string",
    )
    records = payloads.select(
        js.parse_record(F.col("payload"), schemas.struct(a=schemas.STRING))["a"]
    )
    assert [text for (text,) in records.collect()] == values


def test_parser_matches_standard_library(spark):
    large_payload = json.dumps(
        {
            "b": 'x"\\' * 100_000,
            **{str(index): index for index in range(20_000)},
            "a": "end",
        }
    )
    payloads = [
        *generate_corrupted_documents(30_000),
        *EDGE_CASE_PAYLOADS,
        *MALFORMED_PAYLOADS,
        large_payload,
    ]
    expected = []
    for index, value in enumerate(map(load, payloads)):
        field_value = value.get("a") if isinstance(value, dict) else None
        expected.append(
            dict(
                number=index,
                payload=payloads[index],
                valid=value is not NOT_JSON,
                items=len(value) if isinstance(value, list) else None,
                has_key="a" in value if isinstance(value, dict) else None,
                text=field_value if isinstance(field_value, str) else None,
                amount=(
                    float(field_value) if type(field_value) in (int, float) else None
                ),
                integer=(
                    field_value
                    if type(field_value) is int and abs(field_value) < 2**63
                    else None
                ),
                flag=field_value if type(field_value) is bool else None,
            )
        )
    payload = F.col("payload")
    token = js.get_member(js.parse_object(payload), "a")
    result = spark.createDataFrame(
        enumerate(payloads), "number long, payload string"
    ).withColumns(
        dict(
            valid=js.is_valid(payload),
            items=F.array_size(js.parse_array(payload)),
            has_key=F.array_size(js.missing_keys(js.parse_object(payload), ["a"])) == 0,
            text=js.as_text(token),
            amount=js.as_number(token),
            integer=js.as_integer(token),
            flag=js.as_boolean(token),
        )
    )
    assert_rows_equal(result, expected, "number payload", 0)

    column_types = dict(amount=schemas.DOUBLE, flag=schemas.BOOLEAN)
    records = {
        name: js.parse_record(payload, schemas.struct(a=data_type))
        for name, data_type in column_types.items()
    }
    typed_result = result.withColumns(
        {name: record["a"] for name, record in records.items()}
    )
    assert_rows_equal(typed_result, expected, "number payload", 0)
    assert result.where(records["amount"].isNull() != F.isnull("has_key")).isEmpty()
