"""Integration tests for the corpus pipeline, running each stage on the previous stage's output."""

import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import corpus
from tests.support import read_rows, collect_rows
from wickflow.llm.decontamination import find_overlaps
from wickflow.llm.queries import read_table
from wickflow.workspace import materialize


def run_stages(spark, docs, data_dir):
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
        yield docs


def texts_by_id(docs):
    return {row["doc_id"]: row["text"] for row in collect_rows(docs)}


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    benchmark_df = read_table(spark, sample_dir, "benchmark")
    filtered_df, deduplicated_df, decontaminated_df, anonymized_df, pieces_df = (
        run_stages(spark, docs, sample_dir)
    )
    for result in (filtered_df, deduplicated_df, decontaminated_df, anonymized_df):
        assert (
            result.dtypes == docs.dtypes
            and result.where("n_chars != length(text)").isEmpty()
        )

    filtered_texts = texts_by_id(filtered_df)
    label_matches = [
        (row["doc_id"] in filtered_texts) == row["quality"]
        for row in read_rows(sample_dir, "labels")
    ]
    assert sum(label_matches) > 0.98 * len(label_matches)

    component_rows = [
        row
        for row in corpus.run_sql(sample_dir, "near_duplicate_classes")
        if row["doc_id"] in filtered_texts
    ]
    min_id_by_component = {
        row["component_id"]: row["doc_id"]
        for row in sorted(component_rows, key=lambda row: -row["doc_id"])
    }
    deduplicated_texts = texts_by_id(deduplicated_df)
    decontaminated_texts = texts_by_id(decontaminated_df)
    assert (
        deduplicated_texts
        == {doc_id: filtered_texts[doc_id] for doc_id in min_id_by_component.values()}
        != filtered_texts
    )

    contaminated_texts = texts_by_id(
        find_overlaps(deduplicated_df, benchmark_df).where("n_hit > 0")
    )
    assert (
        {
            doc_id
            for doc_id in deduplicated_texts
            if decontaminated_texts.get(doc_id) != deduplicated_texts[doc_id]
        }
        == contaminated_texts.keys()
        != set()
    )
    assert find_overlaps(decontaminated_df, benchmark_df).where("n_hit > 0").isEmpty()

    emails = [
        set(re.findall(r"\S+@\S+", " ".join(texts.values())))
        for texts in (decontaminated_texts, texts_by_id(anonymized_df))
    ]
    assert len(emails[0]) == len(emails[1]) > 0 and emails[0].isdisjoint(emails[1])

    def count_tokens_by_doc(packed_df):
        return dict(packed_df.groupBy("doc_id").agg(F.sum("length")).collect())

    assert count_tokens_by_doc(pieces_df).keys() == decontaminated_texts.keys()
    assert count_tokens_by_doc(
        corpus_pipeline.run(spark, sample_dir)
    ) == count_tokens_by_doc(pieces_df)


def test_job_resumes_from_failed_stage(
    spark, sample_dir, tmp_path, monkeypatch, capsys
):
    def filter_even_ids(spark, docs, data_dir):
        return docs.where("doc_id % 2 = 0")

    def fail(spark, docs, data_dir):
        return docs.withColumn("text", F.raise_error("made-up failure").cast("string"))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", filter_even_ids), ("second", fail)]
    )
    with pytest.raises(Exception, match="made-up failure"):
        corpus_pipeline.main([sample_dir, str(tmp_path)])
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", fail), ("second", filter_even_ids)]
    )
    corpus_pipeline.main([sample_dir, str(tmp_path)])

    first_summary, resumed_first_summary, second_summary = (
        line.split("\t") for line in capsys.readouterr().out.splitlines()
    )
    even_id_count = sum(
        row["doc_id"] % 2 == 0 for row in read_rows(sample_dir, "documents")
    )
    assert first_summary == resumed_first_summary and second_summary[:2] == [
        "second",
        str(even_id_count),
    ]


def test_each_stage_handles_edge_case_rows(spark, sample_dir):
    docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, corpus.edge_case_rows())
    ).withColumn("score", F.lit(None))
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        result = stage(spark, docs, sample_dir)
        assert result.columns == docs.columns
        corpus.assert_columns_preserved(collect_rows(result))
    assert packing_stage(spark, docs, sample_dir).where("start = 0").count() == len(
        corpus.edge_case_rows()
    )


def test_empty_corpus_produces_empty_output(spark, sample_dir):
    empty_df = read_table(spark, sample_dir, "documents").limit(0)
    assert all(result.isEmpty() for result in run_stages(spark, empty_df, sample_dir))
