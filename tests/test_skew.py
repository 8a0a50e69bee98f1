"""Chunked series and salted joins match standard windows and joins while avoiding straggler tasks."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    make_bar,
    minute,
    collect_rows,
    to_dataframe,
)
from wickflow.operators.audits import missing_offset_ranges
from wickflow.operators.bars import bar_series
from wickflow.operators.components import component_roots
from wickflow.operators.recurrence import linear_scan
from wickflow.operators.series import CHUNK, MAX, SUM, Series
from wickflow.operators.skew import KeyProfile, fits_broadcast, salted_join
from wickflow.schemas import RAW_MESSAGES


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows: half share one hot key in two dense, widely separated ranges; a sixth have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, -1).when(row_id % 3 > 0, row_id % 50)
    position = row_id + F.when(row_id > 1000, 10**15).otherwise(0)
    value = F.when(row_id % 7 > 0, F.pmod(F.xxhash64(row_id), F.lit(1000)))
    return spark.range(3000).select(
        "id", key.alias("key"), position.alias("position"), value.alias("value")
    )


def test_chunked_series_matches_standard_window(skewed, split):
    series = Series.of(skewed, ["key"], "position", before=5, after=3)
    value = F.col("value")
    assert series.is_cut
    windowed = series.with_columns(
        back=series.lag(value, 5),
        ahead=series.lead(value, 3),
        recent=F.sum(value).over(series.preceding(5)),
    )
    result = (
        windowed.running(total=(SUM, value))
        .running(include_current=False, record=(MAX, value))
        .extremes("value")
    )

    window = Window.partitionBy("key").orderBy("position")
    expected = skewed.withColumns(
        {
            "back": F.lag(value, 5).over(window),
            "ahead": F.lead(value, 3).over(window),
            "recent": F.sum(value).over(window.rowsBetween(-5, -1)),
            "total": F.sum(value).over(window),
            "record": F.max(value).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "value_min": F.min(value).over(Window.partitionBy("key")),
            "value_max": F.max(value).over(Window.partitionBy("key")),
        }
    )
    assert_rows_equal(result.frame(), expected, "id")


def test_chunking_from_small_sample_matches_standard_window(skewed, split):
    full_profile = KeyProfile.measure(skewed, ["key"], "position")
    sampled_profile = KeyProfile(
        full_profile.points.sample(frac=0.1, random_state=0), 16
    )
    series = Series.of(
        skewed, ["key"], "position", before=4, after=4, profile=sampled_profile
    )
    result = series.with_columns(
        back=series.lag("id", 4), ahead=series.lead("id", 4)
    ).frame()
    window = Window.partitionBy("key").orderBy("position")
    assert series.is_cut
    assert_rows_equal(
        result,
        skewed.withColumns(
            {"back": F.lag("id", 4).over(window), "ahead": F.lead("id", 4).over(window)}
        ),
        "id",
    )


def test_hot_key_is_split_into_small_chunks(skewed, split):
    chunk_counts = (
        Series.of(skewed, ["key"], "position", before=5)
        .rows.groupBy("key", CHUNK)
        .count()
    )
    assert chunk_counts.agg(F.max("count")).first()[0] < 150


@pytest.mark.parametrize("new_ids", [False, True], ids=["copies", "versions"])
def test_heavily_repeated_bar_is_deduplicated_before_shuffle(spark, split, new_ids):
    duplicates = [make_bar(5, 7, bar_id=1000 + i * new_ids) for i in range(300)]
    series = bar_series(
        to_dataframe(spark, [make_bar(i) for i in range(600)] + duplicates)
    )
    assert series.profile.piled_up
    assert (
        sorted(row["close"] for row in collect_rows(series.frame()))
        == [7] + [100] * 599
    )


def test_offset_gap_boundaries_handle_duplicate_offsets(spark, routes):
    offsets = [1, *[5] * 300, 9]
    messages = [
        dict(
            message_id=i,
            topic="raw.stocks",
            topic_partition=0,
            topic_offset=offset,
            broker_time=minute(i),
        )
        for i, offset in enumerate(offsets)
    ]
    gaps = collect_rows(
        missing_offset_ranges(to_dataframe(spark, messages, RAW_MESSAGES)).orderBy(
            "first_missing"
        )
    )
    boundaries = [(gap["time_before"], gap["time_after"]) for gap in gaps]
    assert boundaries == [(minute(0), minute(1)), (minute(300), minute(301))]


def test_lag_beyond_chunk_overlap_raises(skewed):
    with pytest.raises(ValueError, match="prepared for 2"):
        Series.of(skewed, ["key"], "position", before=2).lag("value", 3)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_standard_join(spark, skewed, split, how):
    right_df = spark.createDataFrame(
        [(-1, "a"), (-1, "b"), (3, "c"), (None, "d"), (77, "e")],
        "key long, label string",
    )
    assert max(KeyProfile.measure(skewed, ["key"]).lanes()["_lanes"].to_pylist()) > 10
    result = salted_join(skewed, right_df, ["key"], how, spread_by=["id"])
    assert_rows_equal(
        result,
        skewed.join(right_df, "key", how),
        "id label" if "label" in result.columns else "id",
    )


def test_broadcast_size_is_measured_in_bytes(spark):
    assert fits_broadcast(spark.range(100).select(F.lit("x").alias("symbol")))
    assert not fits_broadcast(
        spark.range(100).select(F.repeat(F.lit("x"), 10**6).alias("symbol"))
    )


def test_connected_components_of_path_and_star_graphs(spark, routes):
    nodes = random.Random(0).sample(range(1000), 260)
    groups = [nodes[:150], nodes[150:152], nodes[152:]]
    edges = [
        *zip(groups[0], groups[0][1:]),
        tuple(groups[1]),
        *((groups[2][0], node) for node in groups[2][1:]),
    ]
    roots = component_roots(
        spark.createDataFrame([sorted(edge) for edge in edges], "low long, high long")
    )
    assert sorted(roots.collect()) == sorted(
        (min(group), node) for group in groups for node in group if node > min(group)
    )


@given(
    st.lists(
        st.tuples(st.sampled_from([0.0, 0.3, 13 / 14, 1.0]), st.floats(0, 1e6)),
        min_size=1,
    ),
    st.floats(0, 1e6),
)
def test_vectorized_scan_matches_loop(terms, initial):
    expected = [initial]
    for decay, increment in terms:
        expected.append(decay * expected[-1] + increment)
    assert linear_scan(*np.array(terms).T, initial) == pytest.approx(
        expected[1:], rel=1e-12
    )


def test_overflow_does_not_propagate_across_series():
    decay = np.array([0, 0.5, 0, 0.5])
    increment = np.array([np.inf, 1, 2, 1])
    assert linear_scan(decay, increment, np.nan).tolist() == [np.inf, np.inf, 2, 2]
