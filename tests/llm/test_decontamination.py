"""Test suffix automaton decontamination against a brute-force sliding window search."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    random_text,
    extract_words,
)
from tests.support import assert_rows_equal, collect_rows
from wickflow.llm import queries
from wickflow.llm.decontamination import (
    OverlapConfig,
    SuffixAutomaton,
    WindowFinder,
    find_overlaps,
    remove_overlaps,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(["a", "B,", "é"]), max_size=14).map(" ".join),
    max_size=5,
)


def reference_overlaps(text, items, config):
    words = extract_words(text, WORD_PATTERN)
    positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, extract_words(item, WORD_PATTERN)) for item_id, item in items
    ):
        width = config.window(len(item_words))
        windows = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in windows:
                positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(words), sorted(positions), sorted(map(str, matched_ids - {None}))


def hits_of(row):
    spans = [
        tuple(span.values()) if isinstance(span, dict) else span
        for span in row["spans"]
    ]
    return (
        row["n_words"],
        [position for start, end, *_ in spans for position in range(start, end)],
        row["item_ids"],
    )


def create_benchmark_df(spark, items):
    return create_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


@settings(deadline=None)
@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=30))
def test_suffix_automaton_tracks_longest_match(items, text):
    def longest_match_length(end):
        return max(
            (
                end - start
                for start in range(end)
                if any(text[start:end] in item for item in items)
            ),
            default=0,
        )

    lengths = [
        length
        for _, length in SuffixAutomaton([item.encode() for item in items]).stream(
            text.encode()
        )
    ]
    assert lengths == [longest_match_length(end) for end in range(1, len(text) + 1)]


@settings(deadline=None, max_examples=300)
@given(TEXTS_STRATEGY, TEXTS_STRATEGY, st.integers(1, 6), st.sampled_from([1.0, 0.5]))
def test_window_finder_matches_brute_force(items, texts, window_size, coverage):
    config = OverlapConfig(window_size, coverage)
    item_ids = pa.array(map(str, range(len(items))), pa.string())
    finder = WindowFinder(
        pa.table({"item_id": item_ids, "text": pa.array(items, pa.string())}), config
    )
    expected = [
        reference_overlaps(text, list(enumerate(items)), config) for text in texts
    ]
    assert list(map(hits_of, finder(pa.array(texts, pa.string())))) == expected


@pytest.mark.parametrize(
    "limits",
    [OverlapConfig(), OverlapConfig(shard_bytes=400)],
    ids=["one_shard", "several_shards"],
)
def test_handles_edge_case_rows_and_benchmark_items(spark, limits):
    long_text_words = random_text("long", 200).split()
    items = [
        (item_id, " ".join(long_text_words[item_id * 9 : item_id * 9 + 14]))
        for item_id in (1, 2, 3, 10, 11, 20)
    ]
    items += [
        (30, None),
        (31, "?!"),
        (32, "X"),
        (None, random_text("same", 12)),
        (2, random_text("other", 3)),
        items[0],
    ]
    docs = corpus.with_conflicting_columns(create_documents_df(spark, edge_case_rows()))
    rows = collect_rows(find_overlaps(docs, create_benchmark_df(spark, items), limits))
    corpus.assert_columns_preserved(rows)
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        assert hits_of(row) == reference_overlaps(row["text"], items, limits)
        assert row["n_hit"] == len(hits_of(row)[1])


def test_handles_empty_tables(spark):
    assert find_overlaps(
        create_documents_df(spark, []), create_benchmark_df(spark, ["a b"])
    ).isEmpty()
    assert (
        find_overlaps(
            create_documents_df(spark, ["a b"]), create_benchmark_df(spark, [])
        )
        .first()
        .n_hit
        == 0
    )


def test_removes_overlaps_and_drops_mostly_contaminated_documents(spark):
    item = "one two three four five six seven eight nine tén eleven"
    clean_text = random_text(0, 20)
    texts = [
        f"Über {clean_text}: ONE, two three four five six\nseven eight nine tén. Ende",
        f"{item} more",
        item[:40],
        None,
    ]
    cleaned_df = remove_overlaps(
        create_documents_df(spark, texts), create_benchmark_df(spark, [item])
    )
    assert dict(cleaned_df.collect()) == {
        0: f"Über {clean_text}: [removed]. Ende",
        2: texts[2],
        3: None,
    }
    assert (
        "Exchange hashpartitioning"
        not in cleaned_df._jdf.queryExecution().executedPlan().toString()
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = corpus.run_sql(sample_dir, "benchmark_overlaps")
    assert any(row["contaminated"] for row in expected)
    assert_rows_equal(
        queries.benchmark_overlaps(spark, sample_dir).drop("longest_match"),
        expected,
        "doc_id",
    )
