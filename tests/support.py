"""Helpers for building small test inputs and comparing results as lists of dicts."""

import contextlib
import datetime as dt
import io
import json
import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from wickflow.plans import sql
from wickflow.schemas import BAR_HISTORY, INPUT_TABLES
from wickflow.sources.inputs import get_input_path

UTC = dt.timezone.utc
START = dt.datetime(2026, 1, 5, 15, 0, tzinfo=UTC)


def minute(number):
    return START + dt.timedelta(minutes=number)


def make_bar(number, close=100.0, **overrides):
    """Build a bar history row for the given minute offset, received one minute later."""
    close = float(close)
    prices = dict(open=close, high=close + 1, low=close - 1, close=close, price=close)
    metadata = dict(
        bar_id=number, received_at=minute(number + 1), bar_time=minute(number)
    )
    return {
        **metadata,
        "symbol": "AAA",
        "market": "crypto",
        **prices,
        "volume": 100.0,
        "trades": 5,
        **overrides,
    }


def to_arrow(rows, schema):
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def to_dataframe(spark, rows, schema=BAR_HISTORY):
    return spark.createDataFrame(to_arrow(rows, schema), schema)


def write_tables(data_dir, **tables):
    """Write all input tables as Parquet, using an empty table for any not provided."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            to_arrow(tables.get(name, []), schema), get_input_path(data_dir, name)
        )
    return str(data_dir)


def write_stream_file(source_dir, rows, schema):
    """Add a Parquet file to a streaming source, with a later modification time than the previous files."""
    source_dir = Path(source_dir)
    source_dir.mkdir(exist_ok=True)
    file_index = len(list(source_dir.iterdir()))
    path = source_dir / f"part-{file_index}.parquet"
    pq.write_table(to_arrow(rows, schema), path)
    os.utime(path, (START.timestamp() + file_index,) * 2)
    return str(source_dir)


def read_rows(data_dir, name):
    return collect_rows(pq.read_table(get_input_path(data_dir, name)))


def collect_rows(result):
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = result.to_pylist()
    return [
        {name: _normalize_value(name, value) for name, value in row.items()}
        for row in result
    ]


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def _normalize_value(name, value):
    if isinstance(value, dt.datetime):
        return value.astimezone(UTC)
    return json.loads(value) if name == "details" and isinstance(value, str) else value


def max_row_per_key(rows, key, order_by, count_column="count"):
    """Return the row with the greatest ``order_by`` values per key, with the key's row count in ``count_column``."""
    groups = group_rows(rows, key, order_by)
    return [{**group[-1], count_column: len(group)} for group in groups.values()]


def group_rows(rows, key, order_by=""):
    groups = {}
    for row in sorted(rows, key=lambda row: [row[name] for name in order_by.split()]):
        groups.setdefault(tuple(row[name] for name in key.split()), []).append(row)
    return groups


def run_sql(data_dir, name):
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(get_input_path(data_dir, table)).create_view(table)
        return collect_rows(connection.sql(sql.load_statement(name)).to_arrow_table())


def _values_match(left, right, tolerance):
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _values_match(left[name], right[name], tolerance) for name in left
        )
    if isinstance(left, float) and isinstance(right, (float, int)):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-10) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(result, expected, key, tolerance=1e-7):
    """Assert that both inputs have the same unique ``key`` values and match on every column of ``result``."""

    def index_by_key(rows):
        rows_by_key = {tuple(row[name] for name in key.split()): row for row in rows}
        assert len(rows_by_key) == len(rows), f"repeated values of {key}"
        return rows_by_key

    actual_by_key = index_by_key(collect_rows(result))
    expected_by_key = index_by_key(collect_rows(expected))
    extra_keys = list(actual_by_key.keys() - expected_by_key.keys())
    missing_keys = list(expected_by_key.keys() - actual_by_key.keys())
    assert not (
        extra_keys or missing_keys
    ), f"{len(extra_keys)} surplus {extra_keys[:3]}, {len(missing_keys)} missing {missing_keys[:3]}"
    for row_key, row in actual_by_key.items():
        mismatches = {
            name: (value, expected_by_key[row_key][name]) for name, value in row.items()
        }
        mismatches = {
            name: pair
            for name, pair in mismatches.items()
            if not _values_match(*pair, tolerance)
        }
        assert not mismatches, f"at {row_key}, (actual, expected): {mismatches}"
