"""Tests for line and paragraph deduplication against a sequential reference implementation."""

import itertools
import re

from pyspark.sql import functions as F

from tests.llm import corpus
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    random_text,
    extract_words,
)
from tests.support import read_rows, collect_rows
from wickflow.llm import queries
from wickflow.llm.repeated_lines import PARAGRAPH_SEPARATOR, remove_repeats


def collect_texts(result):
    return [
        row["text"]
        for row in sorted(collect_rows(result), key=lambda row: row["doc_id"])
    ]


def reference_remove_repeats(texts, min_words=1):
    seen = set()

    def is_duplicate(line):
        previous_count = len(seen)
        seen.add(tuple(line.casefold().split()))
        return len(seen) == previous_count

    for text in texts:
        runs = (
            (duplicate, "".join(run))
            for duplicate, run in itertools.groupby(
                re.findall(".+\n?", text), is_duplicate
            )
        )
        yield "".join(
            run
            for duplicate, run in runs
            if not duplicate or len(run.split()) < min_words
        )


def test_keeps_first_occurrence_and_reports_original_offsets(spark):
    texts = [
        "Größe one\nshared  Line\nown\nOWN",
        "星 é\r\nSHARED line \r\n\r\nﬁn\nlast",
        "fin",
    ]
    result = remove_repeats(create_documents_df(spark, texts), min_words=1)
    assert collect_texts(result) == [
        "Größe one\nshared  Line\nown\n",
        "星 é\r\nﬁn\nlast",
        "",
    ]
    (row,) = collect_rows(result.where("doc_id = 1"))
    assert row["removed_spans"] == [dict(start=5, end=21, start_byte=8, end_byte=24)]
    assert row["removed_chars"] == 16


def test_query_deduplicates_short_lines_and_lines_without_spaces(spark, tmp_path):
    lines = [
        "All rights reserved.",
        "Menu",
        "这一行没有空格但是在每一篇文章里都会重复出现",
    ]
    texts = [f"own {i}\n{lines[i % 3]}\nend {i}" for i in range(8)]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [*texts[:3], *(f"own {i}\nend {i}" for i in range(3, 8))]
    assert (
        collect_texts(queries.documents_without_repeats(spark, str(tmp_path)))
        == expected
    )


def test_min_words_applies_to_runs_of_consecutive_duplicate_lines(spark):
    texts = ["a b\nc d\ne f\n", "x\na b\ny\n", "z\ne f\na b\nc d"]
    assert collect_texts(
        remove_repeats(create_documents_df(spark, texts), min_words=5)
    ) == [*texts[:2], "z\n"]


def test_deduplicates_paragraphs_with_custom_rank(spark):
    docs = create_documents_df(
        spark, ["a\nb\n\nc", "a b\n \nd\nc", "c\n\na b"]
    ).withColumn("trust", F.nullif("doc_id", F.lit(0)))
    result = remove_repeats(
        docs, PARAGRAPH_SEPARATOR, min_words=1, rank=-F.col("trust")
    )
    assert collect_texts(result) == ["", "d\nc", "c\n\na b"]


def test_keeps_one_copy_of_high_frequency_line(spark, routes):
    texts = [f"{random_text(i, 8)}\n{random_text('footer', 60)}" for i in range(700)]
    assert collect_texts(
        remove_repeats(create_documents_df(spark, texts), passage_words=None)
    ) == list(reference_remove_repeats(texts))


def test_removes_only_long_duplicate_passages_within_lines(spark):
    passages = [
        random_text(f"passage {i}", length)
        for i, length in enumerate([29, 50, 51, 200] * 10)
    ]
    texts = [
        f"é{copy_id} {passage} {copy_id}" for copy_id in "ab" for passage in passages
    ]
    rows = sorted(
        collect_rows(
            remove_repeats(create_documents_df(spark, [*texts, "echo " * 500]))
        ),
        key=lambda row: row["doc_id"],
    )
    assert [row["text"] for row in rows[:40]] == texts[:40] and 30 <= len(
        rows.pop()["text"].split()
    ) < 75
    for row, text, passage in zip(rows[40:], texts[40:], passages):
        removed = "".join(
            text[span["start"] : span["end"]] for span in row["removed_spans"]
        )
        assert removed.strip() in passage and row["text"] == text.replace(removed, "")
        assert removed == (f"{passage} " if len(passage.split()) >= 50 else "")


def test_removes_entire_multiline_passage_at_any_offset(spark, routes):
    passage = "\n".join(
        random_text(f"line {i}", length) for i, length in enumerate([7, 40, 9])
    )
    contexts = [
        (random_text(f"before {n}", n % 30), random_text(f"after {n}", n % 7 * 5))
        for n in range(1, 500)
    ]
    texts = [
        f"{prefix} é{n} {passage} {n} {suffix}"
        for n, (prefix, suffix) in enumerate(contexts)
    ] + [passage]
    expected = [
        texts[0],
        *(text.replace(f"{passage} ", "") for text in texts[1:-1]),
        "",
    ]
    assert collect_texts(remove_repeats(create_documents_df(spark, texts))) == expected


def test_handles_edge_case_rows(spark):
    rows = collect_rows(
        remove_repeats(
            corpus.with_conflicting_columns(
                create_documents_df(spark, edge_case_rows())
            )
        )
    )
    corpus.assert_columns_preserved(rows)
    expected = [
        (doc_id, "" if text == random_text("same", 30) and doc_id != 8 else text)
        for doc_id, text in edge_case_rows()
    ]
    assert sorted(((row["doc_id"], row["text"]) for row in rows), key=str) == sorted(
        expected, key=str
    )
    assert remove_repeats(create_documents_df(spark, [])).isEmpty()


def test_matches_reference_on_sample_data(spark, sample_dir):
    texts = collect_texts(read_rows(sample_dir, "documents"))
    assert (
        collect_texts(
            remove_repeats(create_documents_df(spark, texts), passage_words=None)
        )
        == list(reference_remove_repeats(texts))
        != texts
    )
    min_words_result = remove_repeats(
        create_documents_df(spark, texts), min_words=5, passage_words=None
    )
    assert (
        collect_texts(min_words_result)
        == list(reference_remove_repeats(texts, min_words=5))
        != texts
    )


def test_query_shortens_only_documents_with_duplicate_content(spark, sample_dir):
    texts = collect_texts(read_rows(sample_dir, "documents"))
    seen = set()

    def has_duplicate_ngram(words, n):
        ngrams = [
            tuple(words[start : start + n]) for start in range(len(words) - n + 1)
        ]
        previous_count = len(seen)
        seen.update(ngrams)
        return len(seen) < previous_count + len(ngrams)

    results = collect_texts(queries.documents_without_repeats(spark, sample_dir))
    for text, line_deduplicated, result in zip(
        texts, reference_remove_repeats(texts), results, strict=True
    ):
        removal_allowed = has_duplicate_ngram(extract_words(text), 30)
        removal_required = has_duplicate_ngram(extract_words(text), 50)
        assert len(result) <= len(line_deduplicated) and (
            removal_allowed or result == line_deduplicated
        )
        assert not removal_required or len(extract_words(result)) < len(
            extract_words(text)
        )
