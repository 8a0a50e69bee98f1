"""Tests for the quality, toxicity and language classifiers: gradients, held-out accuracy and edge cases."""

import collections
import itertools
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from tests.llm.corpus import create_documents_df, edge_case_rows, random_text
from tests.support import read_rows, collect_rows
from wickflow.llm import language, quality, queries, toxicity
from wickflow.llm.chains import SequenceBatch
from wickflow.llm.training import SampleLimits, sample_labelled_texts


def assert_gradients(loss_fn, parameters, gradients):
    """Compare the largest entries of each gradient with finite differences."""
    for values, gradient in zip(parameters, gradients, strict=True):
        for index in np.argsort(-np.abs(gradient), axis=None)[:12]:
            losses = []
            for step in (1e-6, -2e-6, 1e-6):
                values.flat[index] += step
                losses.append(loss_fn())
            assert gradient.flat[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, rel=1e-3, abs=1e-6
            )


def held_out_pairs(result_df, ground_truth, label_col, prediction_col):
    labels_by_id = {row["doc_id"]: row[label_col] for row in ground_truth}
    rows = collect_rows(result_df)
    assert all(0 <= row["score"] <= 1 for row in rows)
    return [
        (labels_by_id[row["doc_id"]], row[prediction_col])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels_by_id
    ]


def recall_by_label(pairs):
    return {
        label: np.mean(
            [predicted == label for actual, predicted in pairs if actual == label]
        )
        for label, _ in pairs
    }


def test_balanced_sample_keeps_rare_labels(spark, routes):
    label_expr = "CASE WHEN id < 5 THEN 'rare' WHEN id < 500 THEN 'some' ELSE 'most' END AS label"
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "concat('text ', id) AS text", label_expr
    )
    _, labels = sample_labelled_texts(
        docs, docs, "label", SampleLimits(205, 2**20, balanced=True), "doc_id", "text"
    )
    counts = collections.Counter(labels.to_pylist())
    assert counts.total() == 205 and counts["rare"] == 5 and 75 < counts["some"] < 125


def test_crf_gradients_match_finite_differences():
    lines = quality.describe_lines(
        pa.array(["One line.\n$$ $$\nlast", None, "A | b\n"])
    )
    rng = np.random.default_rng(0)
    n_features = lines.features.shape[1]
    true_labels = np.array([1, 0, 1, 0])
    parameters = [rng.normal(0, 0.2, shape) for shape in ((n_features, 3), 1, (2, 2))]
    model = quality.QualityModel(np.zeros(n_features), np.ones(n_features), *parameters)

    def path_weight(labels):
        labels = np.array(labels)
        return np.exp(
            model.log_odds(lines) @ labels
            + model.transitions[labels[:2], labels[1:3]].sum()
        )

    def loss():
        return np.log(
            sum(map(path_weight, itertools.product((0, 1), repeat=4)))
            / path_weight(true_labels)
        )

    assert_gradients(
        loss,
        parameters,
        model.gradients(lines, SequenceBatch(lines.offsets), true_labels),
    )


def test_line_scores_use_context_and_are_weighted_by_length(spark):
    rng = random.Random(0)

    def generate_line(is_good):
        words = random_text(rng.random(), rng.randrange(6, 30))
        return (
            "ok"
            if rng.random() < 0.15
            else f"{words.capitalize()}." if is_good else words.replace(" ", " | ")
        )

    line_labels = [
        [is_good for _ in range(3) for is_good in [rng.randrange(2)] * 4]
        for _ in range(150)
    ]
    docs = create_documents_df(
        spark, ["\n".join(map(generate_line, labels)) for labels in line_labels]
    )
    model = quality.train(
        docs,
        spark.createDataFrame(
            list(enumerate(line_labels)), "doc_id long, quality array<int>"
        ),
    )
    good_line = f"{random_text(1, 30).capitalize()}."
    bad_line = random_text(2, 10).replace(" ", " | ")
    lines = [good_line, "ok", good_line, bad_line, "ok", bad_line]
    row = model.score(
        create_documents_df(spark, ["\n".join(lines)]), lines="lines"
    ).first()
    assert np.round(row.lines).tolist() == [1, 1, 1, 0, 0, 0]
    assert row.score == pytest.approx(
        np.average(row.lines, weights=list(map(len, lines)))
    )


def test_quality_recall_on_held_out_documents(spark, large_sample_dir):
    result_df = queries.quality_scores(spark, large_sample_dir)
    ground_truth = read_rows(large_sample_dir, "labels")
    assert (
        min(
            recall_by_label(
                held_out_pairs(result_df, ground_truth, "quality", "predicted")
            ).values()
        )
        > 0.97
    )


def test_factorization_machine_sums_all_pairwise_interactions():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=4)
    factors = rng.normal(size=(4, 3))
    values = rng.random(4)
    model = toxicity.ToxicityModel(
        pd.Index(range(4)), np.ones(4), weights, factors, np.array([0.5])
    )
    interactions = sum(
        factors[a] @ factors[b] * values[a] * values[b]
        for a, b in itertools.combinations(range(4), 2)
    )
    log_odds, _ = model.log_odds(
        toxicity.Terms(np.arange(4), values, np.array([0, 0, 4]))
    )
    assert log_odds == pytest.approx([0.5, 0.5 + weights @ values + interactions])


def test_toxicity_model_learns_interactions_that_a_linear_model_cannot(spark):
    # Each synthetic insult is toxic only when paired with its matching group, so no single word is predictive.
    cases = [(i % 2, i // 2 % 2) for i in range(1600)]
    texts = [
        f"{random_text(n, 4, 50)} insult{insult} group{group}"
        for n, (insult, group) in enumerate(cases)
    ]
    docs = create_documents_df(spark, texts).withColumn(
        "toxic", F.expr("int(doc_id % 2 = doc_id div 2 % 2)")
    )

    def evaluate_accuracy(rank):
        model = toxicity.train(docs, docs.where("doc_id < 1200"), rank=rank)
        return (
            model.score(docs.where("doc_id >= 1200"))
            .selectExpr("avg(int(int(score >= 0.5) = toxic))")
            .first()[0]
        )

    assert evaluate_accuracy(rank=0) < 0.65 and evaluate_accuracy(rank=8) > 0.97


def test_toxicity_model_generalizes_to_unseen_suffixes_and_uppercase(spark):
    # The synthetic insult has a different suffix in every toxic text.
    texts = [random_text(i, 12, 50) + f" gräzz{i}" * (i % 2) for i in range(200)]
    docs = create_documents_df(spark, texts).withColumn("toxic", F.col("doc_id") % 2)
    unseen_docs = create_documents_df(
        spark,
        [
            f"{random_text('new', 12, 50)} {word}"
            for word in ("gräzzlich", "GRÄZZEN", "grazie")
        ],
    )
    scores = toxicity.train(docs, docs).score(unseen_docs).orderBy("doc_id").collect()
    assert [row.score >= 0.5 for row in scores] == [True, True, False]


def test_toxicity_recall_on_held_out_documents(spark, large_sample_dir):
    result_df = queries.toxicity_scores(spark, large_sample_dir)
    ground_truth = read_rows(large_sample_dir, "labels")
    # Exclude low-quality toxic documents: they keep their label even when noise has overwritten every insult.
    reliable_labels = [
        row for row in ground_truth if row["quality"] or not row["toxic"]
    ]
    recall = recall_by_label(
        held_out_pairs(result_df, reliable_labels, "toxic", "predicted")
    )
    assert recall[0] > 0.99 and recall[1] > 0.9


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = language.ByteNetwork.random(3, 2, rng, np.float64)
    symbols = rng.integers(97, 100, (6, 3))
    classes = rng.integers(2, size=(6, 3))
    symbols[4:, 0] = 256

    def loss():
        target_probs = np.take_along_axis(
            network.probabilities(symbols), classes[:, None], axis=1
        )[:, 0]
        return -np.log(target_probs[symbols != 256]).mean()

    assert_gradients(loss, network.parameters, network.gradients(symbols, classes))
    assert np.allclose(
        network.probabilities(symbols)[:4, :, 0],
        network.probabilities(symbols[:4])[:, :, 0],
    )


def test_per_byte_language_predictions_are_order_sensitive(spark):
    # Two synthetic languages that share an alphabet and differ only in letter order.
    docs = create_documents_df(
        spark, [word * count for count in range(5, 60) for word in ("abc", "cba")]
    )
    model = language.train(docs.withColumn("lang", F.left("text", F.lit(3))), steps=150)
    row = model.predict(
        create_documents_df(spark, ["abc" * 200 + "cba" * 300]), by_byte=True
    ).first()
    assert (
        row.byte_langs[:585] == ["abc"] * 585 and row.byte_langs[615:] == ["cba"] * 885
    )
    assert row.lang_pred == "cba" and row.score == pytest.approx(0.6, abs=0.03)


def test_language_recall_on_held_out_documents(spark, sample_dir):
    result_df = queries.document_languages(spark, sample_dir)
    ground_truth = read_rows(sample_dir, "documents")
    assert (
        min(
            recall_by_label(
                held_out_pairs(result_df, ground_truth, "lang", "lang_pred")
            ).values()
        )
        > 0.95
    )


SCORERS = {
    "quality": lambda docs, labels: quality.train(docs, labels, "mark", steps=5).score,
    "toxicity": lambda docs, labels: toxicity.train(
        docs, labels, "mark", steps=5
    ).score,
    "language": lambda docs, labels: language.train(
        docs.join(labels, "doc_id"), "mark", steps=5
    ).predict,
}


@pytest.mark.parametrize("name", SCORERS)
def test_handles_edge_case_rows_and_labels(spark, name):
    docs = corpus.with_conflicting_columns(
        create_documents_df(spark, edge_case_rows())
    ).withColumn("score", F.lit("old"))
    labels = [
        (0, 1),
        (1, 0),
        (3, 1),
        (4, 0),
        (4, 1),
        (5, None),
        (8, 1),
        (8, 1),
        (9, 0),
        (None, 1),
        (99, 0),
    ]
    rows = collect_rows(
        SCORERS[name](docs, spark.createDataFrame(labels, "doc_id long, mark int"))(
            docs
        )
    )
    corpus.assert_columns_preserved(rows)
    by_text = {row["text"]: row for row in rows}
    assert (
        len(rows) == len(edge_case_rows())
        and by_text[None]["score"] == by_text[""]["score"]
    )
    assert all(
        0 <= row["score"] <= 1
        and row["score"] == pytest.approx(by_text[row["text"]]["score"])
        for row in rows
    )
    if name != "toxicity":
        assert by_text[None]["score"] == by_text["\n\n"]["score"] == 0
    if name == "language":
        assert {text for text, row in by_text.items() if row["lang_pred"] == "und"} == {
            None,
            "",
            " \t\n",
            "\n\n",
        }


@pytest.mark.parametrize("name", SCORERS)
def test_handles_empty_training_and_scoring_data(spark, name):
    empty_df = create_documents_df(spark, [])
    scorer = SCORERS[name](empty_df, spark.createDataFrame([], "doc_id long, mark int"))
    assert scorer(empty_df).isEmpty()
    assert scorer(
        create_documents_df(spark, ["Some text."])
    ).first().score == pytest.approx(0 if name == "language" else 0.5)
