"""Test the hidden Markov language model against its mathematical definition."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpus
from tests.llm.corpus import create_documents_df, edge_case_rows, extract_words
from tests.support import assert_rows_equal, collect_rows
from wickflow.llm import markov, queries


def generate_sentences(count):
    """Generate synthetic texts of alternating articles and nouns, including some rare nouns."""
    rng = random.Random(0)
    nouns = [f"noun{int(rng.paretovariate(0.7))}" for _ in range(8 * count)]
    return [
        " ".join(f"{rng.choice('ab')} {noun}" for noun in nouns[n::count])
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return markov.train(
        create_documents_df(spark, generate_sentences(300)), states=3, max_symbols=12
    )


def test_scores_match_sum_over_all_state_paths(spark, model):
    counts = Counter(
        word for text in generate_sentences(300) for word in [*text.split(), None]
    )
    rarest_word = min(counts, key=counts.get)
    texts = ["a noun1", f"B {rarest_word} unseen noun2", "", None]
    start, transitions, emissions = model.parameters
    for row in collect_rows(model.score(create_documents_df(spark, texts))):
        words = [*extract_words(texts[row["doc_id"]]), None]
        symbols = model.symbols.of(
            markov._tokenize(pa.array([texts[row["doc_id"]]], pa.string()))[0]
        )
        paths = np.array(list(itertools.product(range(3), repeat=len(words))))
        path_probs = start[paths[:, 0]] * transitions[paths[:, :-1], paths[:, 1:]].prod(
            1
        )
        joint_probs = path_probs * emissions[symbols, paths].prod(1)
        prob_words_given_symbols = math.prod(
            (counts[word] + 0.5) / model.symbols.weights[symbol]
            for word, symbol in zip(words, symbols)
        )
        assert row["score"] == pytest.approx(
            math.log10(joint_probs.sum() * prob_words_given_symbols)
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(words),
            sum(word in counts for word in words),
        )
    assert np.allclose(
        [start.sum(), *transitions.sum(axis=1), *emissions.sum(axis=0)], 1
    )


def test_multi_partition_training_matches_single_partition(spark, model):
    single_partition_model = markov.train(
        create_documents_df(spark, generate_sentences(300), partitions=1),
        states=3,
        max_symbols=12,
    )
    assert all(
        np.allclose(expected, actual, rtol=1e-3)
        for expected, actual in zip(single_partition_model.parameters, model.parameters)
    )
    assert (
        list(model.history) == sorted(model.history) and len(model.symbols.tokens) <= 12
    )


def test_handles_edge_case_rows(spark):
    docs = corpus.with_conflicting_columns(create_documents_df(spark, edge_case_rows()))
    rows = collect_rows(markov.train(docs, passes=1).score(docs))
    expected = [
        (doc_id, len(extract_words(text)) + 1) for doc_id, text in edge_case_rows()
    ]
    assert sorted(
        ((row["doc_id"], row["n_tokens"]) for row in rows), key=str
    ) == sorted(expected, key=str)
    assert all(
        -math.inf < row["score"] < 0 and row["n_known"] == row["n_tokens"]
        for row in rows
    )


def test_handles_empty_tables(spark):
    untrained_model = markov.train(create_documents_df(spark, []), passes=1)
    assert untrained_model.score(create_documents_df(spark, [])).isEmpty()
    assert tuple(
        untrained_model.score(create_documents_df(spark, ["a b"])).first()
    ) == pytest.approx((0, 3, 0, 0, 0))


def test_query_matches_reference_sql_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample_dir
):
    rows = collect_rows(queries.language_model_scores(spark, sample_dir))
    gains = [(row.pop("score") - row["base_score"]) / row["n_tokens"] for row in rows]
    assert_rows_equal(
        rows, corpus.run_sql(sample_dir, "unigram_scores"), "doc_id", 1e-10
    )
    assert np.mean([gain for gain, row in zip(gains, rows) if row["held_out"]]) > 0.2
