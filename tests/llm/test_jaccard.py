"""Test the PartEnum similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tests.llm.corpus import (
    reference_components,
    create_documents_df,
    edge_case_rows,
    random_text,
    extract_words,
)
from tests.support import assert_rows_equal, collect_rows
from wickflow.llm import jaccard, queries
from wickflow.llm.jaccard import PartEnum


def shingles(text, width=5):
    words = extract_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(texts, scheme):
    shingle_sets = [shingles(text, scheme.shingle_words) for text in texts]
    return {
        (left_id, right_id): len(left & right) / len(left | right)
        for (left_id, left), (right_id, right) in combinations(
            enumerate(shingle_sets), 2
        )
        if left and 100 * len(left & right) >= scheme.percent * len(left | right)
    }


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [f"e{rng.randrange(10**6)}"]
    return " ".join(words)


def make_near_duplicate_texts():
    """Generate texts around the similarity threshold: edited copies, prefixes, sliding windows and shared boilerplate."""
    rng = random.Random(0)
    base_words = random_text("chain", 400).split()
    texts = [
        apply_random_edits(random_text(size, size), rng.randrange(2 + size // 40), rng)
        for size in (6, 40, 90, 700) * 25
    ]
    texts += [" ".join(base_words[:length]) for length in range(1, 30)]
    texts += [" ".join(base_words[start : start + 100]) for start in range(40, 300, 10)]
    texts += [
        f"{random_text('boilerplate', 120)} {random_text(seed, rng.randrange(8, 40))}"
        for seed in range(1000, 1040)
    ]
    texts += [random_text(seed, 30, vocabulary=2).upper() for seed in range(20)]
    rng.shuffle(texts)
    return texts


@settings(deadline=None, max_examples=300)
@given(
    st.sampled_from(
        [
            PartEnum(),
            PartEnum(50, cells=4, slack=2),
            PartEnum(90, cells=1, slack=0),
            PartEnum(100),
        ]
    ),
    st.integers(1, 400),
    st.floats(0, 1),
    st.integers(0, 2**32),
)
def test_similar_sets_share_more_signatures_than_either_can_prune(
    scheme, n_shared, left_fraction, seed
):
    n_different = n_shared * 100 // scheme.percent - n_shared
    union = np.random.default_rng(seed).integers(
        -(2**63), 2**63, n_shared + n_different
    )
    left = union[: n_shared + int(left_fraction * n_different)]
    right = union[int(left_fraction * n_different) :]
    band = next(scheme.bands(max(len(left), len(right))))
    assert band in scheme.bands(min(len(left), len(right)))
    shared_signatures = set(scheme.signatures(left, band)) & set(
        scheme.signatures(right, band)
    )
    assert (
        len(shared_signatures)
        > max(scheme.spare(len(left), band), scheme.spare(len(right), band))
        >= 0
    )


@pytest.mark.parametrize("block_sets", [256, 4])
def test_clusters_match_brute_force(spark, monkeypatch, block_sets):
    monkeypatch.setattr(jaccard, "_BLOCK_SETS", block_sets)
    texts = make_near_duplicate_texts()
    component_ids = reference_components(
        range(len(texts)), brute_force_similar_pairs(texts, PartEnum())
    )
    expected = [
        dict(doc_id=n, n_shingles=len(shingles(text)), component_id=component_ids[n])
        for n, text in enumerate(texts)
    ]
    assert_rows_equal(
        jaccard.similarity_classes(create_documents_df(spark, texts)).drop(
            "representative_id"
        ),
        expected,
        "doc_id",
    )


@pytest.mark.parametrize(
    "scheme", [PartEnum(), PartEnum(percent=55, shingle_words=2, cells=4, slack=2)]
)
def test_finds_all_similar_pairs_of_distinct_sets(spark, monkeypatch, scheme):
    monkeypatch.setattr(jaccard, "_BLOCK_SETS", 8)
    texts = list(
        {
            frozenset(shingles(text, scheme.shingle_words)): text
            for text in make_near_duplicate_texts()
        }.values()
    )
    expected = [
        dict(left_id=a, right_id=b, similarity=similarity)
        for (a, b), similarity in brute_force_similar_pairs(texts, scheme).items()
    ]
    assert any(pair["similarity"] == 0.8 for pair in expected)
    assert_rows_equal(
        jaccard.similar_pairs(create_documents_df(spark, texts), scheme),
        expected,
        "left_id right_id",
    )


def test_set_replication_across_tiles_is_batched(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_MIN_TURN_SETS", 1, raising=False)
    rng = random.Random(1)
    batch_sizes = []
    compare_tiles = jaccard.compare_tiles

    def compare_tiles_spy(members, compare, schema):
        batch_sizes.append(
            sum(len(row.tiles) for row in members.select("tiles").collect())
        )
        return compare_tiles(members, compare, schema)

    monkeypatch.setattr(jaccard, "compare_tiles", compare_tiles_spy)
    texts = [
        apply_random_edits(random_text(seed, 200), 2, rng)
        for seed in range(30)
        for _ in range(10)
    ]
    component_ids = reference_components(
        range(len(texts)), brute_force_similar_pairs(texts, PartEnum())
    )
    result_df = jaccard.similarity_classes(create_documents_df(spark, texts)).select(
        "doc_id", "component_id"
    )
    assert_rows_equal(
        result_df,
        [dict(doc_id=n, component_id=component_ids[n]) for n in range(len(texts))],
        "doc_id",
    )
    assert max(batch_sizes) < 1.25 * len(texts) < sum(batch_sizes)


def test_assigns_expected_clusters_to_edge_case_rows(spark):
    result_df = jaccard.similarity_classes(
        corpus.with_conflicting_columns(create_documents_df(spark, edge_case_rows()))
    )
    expected = [
        (doc_id, len(shingles(text)), 8 if doc_id == 9 else doc_id)
        for doc_id, text in edge_case_rows()
    ]
    assert sorted(
        map(tuple, result_df.drop("representative_id").collect()), key=str
    ) == sorted(expected, key=str)
    assert jaccard.similarity_classes(create_documents_df(spark, [])).isEmpty()


def test_deduplication_keeps_one_row_per_cluster(spark, routes):
    rows = [*edge_case_rows(), (-1, random_text("long", 59_000))]
    deduplicated_rows = collect_rows(
        jaccard.drop_near_duplicates(
            corpus.with_conflicting_columns(create_documents_df(spark, rows))
        )
    )
    corpus.assert_columns_preserved(deduplicated_rows)
    assert sorted((row["doc_id"] for row in deduplicated_rows), key=str) == [
        -1,
        0,
        1,
        2,
        3,
        4,
        4,
        5,
        6,
        8,
        None,
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    expected = corpus.run_sql(sample_dir, "near_duplicate_classes")
    assert_rows_equal(
        queries.near_duplicate_classes(spark, sample_dir), expected, "doc_id"
    )
