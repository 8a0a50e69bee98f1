"""Test NN-descent against a brute-force all-pairs comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpus
from tests.support import assert_rows_equal, read_rows, collect_rows
from wickflow.llm import neighbours, queries
from wickflow.llm.neighbours import NNDescentConfig, duplicate_classes


def brute_force_duplicate_classes(vectors, labels, threshold=0.98):
    unit_vectors = np.array(vectors, np.float64)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= threshold)
        & np.equal.outer(labels, labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    component_ids = corpus.reference_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        dict(
            vec_id=vec_id,
            n_links=int(degree),
            component_id=component_ids[vec_id],
            kept=component_ids[vec_id] == vec_id,
        )
        for vec_id, degree in enumerate(adjacency.sum(axis=1))
    ]


def table(spark, vectors, labels):
    return spark.createDataFrame(
        pa.table(
            {"vec_id": range(len(vectors)), "embedding": list(vectors), "label": labels}
        )
    )


@pytest.mark.parametrize("listed_links", [8, 64])
def test_finds_complete_clusters_larger_than_neighbour_list(
    spark, monkeypatch, listed_links
):
    monkeypatch.setattr(neighbours, "_BLOCK_VECTORS", 40)
    rng = np.random.default_rng(0)
    centres = np.repeat(
        rng.normal(size=(402, 32)), [200, 30, *[2] * 100, *[1] * 300], axis=0
    )
    vectors = centres + rng.normal(0, 0.1, centres.shape)
    vectors = rng.permutation(
        np.concatenate([vectors, np.tile(vectors[210], (300, 1)), 3 * vectors[-5:]])
    )
    vectors, labels = vectors.astype(np.float32), (
        rng.random(len(vectors)) < 0.2
    ).astype(int)
    config = NNDescentConfig(listed_links=listed_links, settled=0, recall=1)
    result_df = duplicate_classes(table(spark, vectors, labels), config, within="label")
    assert_rows_equal(
        result_df.drop("audit_recall"),
        brute_force_duplicate_classes(vectors, labels),
        "vec_id",
    )


def test_finds_all_edges_for_peripheral_vectors_of_large_cluster(spark):
    rng = np.random.default_rng(0)
    directions = rng.normal(size=(3000, 63))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)

    def make_ring(angle, count):
        return np.column_stack(
            [np.full(count, np.cos(angle)), np.sin(angle) * directions[:count]]
        )

    # The inner ring is the dense cluster. Outer vectors connect only to same-direction vectors in adjacent rings.
    vectors = rng.permutation(
        np.concatenate(
            [make_ring(0.08, 3000), make_ring(0.275, 300), make_ring(0.47, 50)]
        )
    )
    degrees = (vectors @ vectors.T >= 0.98).sum(axis=1) - 1
    assert (degrees <= 2).sum() == 350
    expected = [
        dict(vec_id=n, n_links=int(degree), component_id=0, kept=n == 0)
        for n, degree in enumerate(degrees)
    ]
    result_df = duplicate_classes(table(spark, vectors, np.zeros(len(vectors), int)))
    assert_rows_equal(result_df.drop("audit_recall"), expected, "vec_id")


def test_recall_audit_detects_missed_edge_despite_full_neighbour_lists(spark):
    edges = [(key, other, 0.99) for key in range(200) for other in range(200, 264)]
    graph_df = spark.createDataFrame(edges, "key long, other long, cosine double")
    *_, recall = neighbours._evaluate_recall(
        graph_df, dict.fromkeys(range(200), 263) | {300: 1}, NNDescentConfig()
    )
    assert recall == 0


def test_nn_descent_recovers_from_poor_initialization_and_reports_accurate_recall(
    spark, caplog
):
    angles = np.random.default_rng(0).uniform(0, 2 * np.pi, (1500, 2))
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    labels = np.zeros(1500, int)
    true_degrees = np.array(
        [row["n_links"] for row in brute_force_duplicate_classes(vectors, labels)]
    )

    def measure_recall(config):
        rows = sorted(
            collect_rows(duplicate_classes(table(spark, vectors, labels), config)),
            key=lambda row: row["vec_id"],
        )
        degrees = np.array([row["n_links"] for row in rows])
        assert (degrees <= true_degrees).all()
        assert rows[0]["audit_recall"] == pytest.approx(
            np.mean(degrees[true_degrees > 0] / true_degrees[true_degrees > 0]),
            abs=0.03,
        )
        return degrees.sum() / true_degrees.sum()

    assert (
        measure_recall(NNDescentConfig(projections=1, max_rounds=0)) < 0.9
        and "audited recall is only" in caplog.text
    )
    # A recall target of 0 disables additional random projections, so any improvement must come from NN-descent.
    assert measure_recall(NNDescentConfig(projections=2, recall=0)) > 0.99


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    isolated_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(2 * invalid_vectors)
    ]
    isolated_rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0, 0.0], 1),
        (23, [1.0, 1.0], 2),
    ]
    connected_rows = [
        (30, [1.0, 1.0], 1),
        (31, [1e300, 1e300], 1),
        (32, [1e-300, 1e-300], 1),
        (33, [1.0, 1.0], 1),
    ]
    schema = "vec_id long, embedding array<double>, label int"
    vectors_df = spark.createDataFrame(
        [
            *isolated_rows,
            *connected_rows,
            connected_rows[0],
            (30, [-1.0, 1.0], 1),
            (None, [1.0, 1.0], 1),
        ],
        schema,
    )
    expected = [
        dict(vec_id=vec_id, n_links=0, component_id=vec_id)
        for vec_id, *_ in isolated_rows
    ]
    expected += [
        dict(vec_id=vec_id, n_links=3, component_id=30) for vec_id, *_ in connected_rows
    ]
    result_df = duplicate_classes(
        corpus.with_conflicting_columns(vectors_df), within="label"
    )
    assert_rows_equal(result_df.select(*expected[0]), expected, "vec_id")
    assert duplicate_classes(spark.createDataFrame([], schema)).isEmpty()


def test_query_matches_brute_force(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    expected = brute_force_duplicate_classes(
        [row["embedding"] for row in rows], [row["label"] for row in rows]
    )
    assert_rows_equal(
        queries.embedding_duplicates(spark, sample_dir).drop("audit_recall"),
        expected,
        "vec_id",
    )
