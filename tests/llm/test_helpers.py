"""Tests for shared helpers: word splitting, forward-backward inference, tiling and training data sampling."""

import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import create_documents_df, random_text, extract_words
from wickflow.llm.chains import SequenceBatch
from wickflow.llm.columns import annotate
from wickflow.llm.grouping import assign_all_pairs_tiles, add_block_counts, salted_join
from wickflow.llm.ragged import lengths_to_offsets
from wickflow.llm.training import SampleLimits, sample_labelled_texts
from wickflow.llm.words import split_words, to_text_buffer
from wickflow.session import session_settings
from wickflow.workspace import Scratch


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAb \n\x00éÉ ", max_size=60), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(to_text_buffer(pa.array(["skipped", *texts], pa.string())[1:]))
    expected = [extract_words(text) for text in texts]
    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    flat_words = list(itertools.chain(*expected))
    assert (
        len(set(zip(flat_words, words.hashes)))
        == len(set(flat_words))
        == len(set(words.hashes))
    )


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(1)
    offsets = lengths_to_offsets(np.array([3, 0, 1, 5, 3]))
    emissions = rng.random((12, 3))
    start = rng.random(3)
    transitions = rng.random((3, 3))
    actual = SequenceBatch(offsets).expectations(emissions, start, transitions)
    expected_states = np.zeros((12, 3))
    expected_transitions = np.zeros((3, 3))
    for seq_index in (0, 2, 3, 4):
        positions = np.arange(offsets[seq_index], offsets[seq_index + 1])
        paths = np.array(list(itertools.product(range(3), repeat=len(positions))))
        transition_weights = start[paths[:, 0]] * transitions[
            paths[:, :-1], paths[:, 1:]
        ].prod(1)
        weights = transition_weights * emissions[positions, paths].prod(1)
        assert np.isclose(actual.log_totals[seq_index], np.log(weights.sum()))
        for path, posterior in zip(paths, weights / weights.sum()):
            expected_states[positions, path] += posterior
            np.add.at(expected_transitions, (path[:-1], path[1:]), posterior)
    assert np.allclose(actual.states, expected_states) and np.allclose(
        actual.transitions, expected_transitions
    )


def test_filter_on_computed_column_does_not_reevaluate_udf(spark):
    scored_df = annotate(
        create_documents_df(spark, ["a", None]),
        "text",
        "a long, b long",
        lambda texts: [[1] * len(texts)] * 2,
    )
    filtered_df = scored_df.where("a > 0 AND b > 0")
    assert (
        filtered_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert filtered_df.count() == 2


def test_salted_join_distributes_skewed_key_across_partitions(spark):
    skewed_df = spark.range(9000).withColumn(
        "group", F.when(F.col("id") < 3000, 0).otherwise(F.col("id"))
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(
        spark, {**shuffle_join_conf, "spark.sql.shuffle.partitions": "32"}
    ):
        joined_df = salted_join(
            skewed_df,
            skewed_df.groupBy("group").agg(F.count("*").alias("size")),
            "group",
            "id",
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 1200


def test_tiles_are_bounded_and_cover_all_pairs_with_an_unsettled_member(spark):
    members_df = spark.range(200).selectExpr(
        "0 AS group", "id AS key", "0.05D AS share", "id >= 50 AS settled"
    )
    with Scratch() as scratch:
        tiles = {
            row.key: set(row.tiles)
            for row in assign_all_pairs_tiles(
                add_block_counts(members_df, scratch)
            ).collect()
        }
    assert all(
        tiles[unsettled_key] & tiles[other_key]
        for unsettled_key in range(50)
        for other_key in range(200)
    )
    assert max(Counter(itertools.chain(*tiles.values())).values()) < 70


def test_training_sample_respects_limits_regardless_of_partitioning(spark):
    texts = [random_text(i, i) for i in range(120)]
    labels_df = spark.range(200).selectExpr("id AS doc_id", "nullif(id % 3, 2) AS mark")
    limits = SampleLimits(rows=40, total_bytes=5000, text_bytes=500)
    input_dfs = create_documents_df(spark, texts, 1), create_documents_df(
        spark, texts, 5
    )
    samples = [
        sample_labelled_texts(docs, labels_df, "mark", limits, "doc_id", "text")
        for docs in input_dfs
    ]
    sampled_texts, sampled_labels = (column.to_pylist() for column in samples[0])
    assert samples[0] == samples[1]
    assert (
        4500 < sum(map(len, sampled_texts)) <= 5000
        and max(map(len, sampled_texts)) <= 500
    )
    assert sampled_labels == [texts.index(text) % 3 for text in sampled_texts]
