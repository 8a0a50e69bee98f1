"""Preprocess raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory containing
the ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.

Usage: ``spark-submit corpus_pipeline.py CORPUS TARGET``. Resubmit the job to resume after a failure.
"""

import argparse
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickflow.llm import quality
from wickflow.llm.columns import unique_column_name
from wickflow.llm.decontamination import remove_overlaps
from wickflow.llm.jaccard import drop_near_duplicates
from wickflow.llm.packing import pack_documents
from wickflow.llm.queries import MIN_QUALITY, TOKENIZER, read_table, surrogate_key
from wickflow.llm.surrogates import replace_entities
from wickflow.llm.tokens import read_tokenizer
from wickflow.sources.files import Folder
from wickflow.sources.inputs import spread
from wickflow.workspace import Scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on the labelled documents and filter out low-scoring or empty documents."""
    score_col = unique_column_name(docs, "_score")
    model = quality.train(docs, read_table(spark, sf_dir, "labels"))
    return (
        model.score(spread(docs), output=score_col)
        .where(F.col(score_col) >= MIN_QUALITY)
        .drop(score_col)
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that overlap benchmark items and drop documents that are mostly contaminated."""
    return _update_char_counts(
        remove_overlaps(docs, read_table(spark, sf_dir, "benchmark"))
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and credentials with surrogate values."""
    return _update_char_counts(replace_entities(docs, surrogate_key(spark)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its token IDs, their checksum and position."""
    return pack_documents(docs, read_tokenizer(TOKENIZER)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", remove_benchmark_passages),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Intermediate results are materialized and released after use."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    with Scratch() as scratch:
        for name, stage in filter_stages:
            previous_docs, docs = docs, scratch.table(stage(spark, docs, sf_dir), name)
            scratch.free(previous_docs)
        return last_stage(spark, scratch.keep(docs), sf_dir)


def write_stages(
    spark: SparkSession, sf_dir: str, target: str
) -> Iterator[tuple[str, str]]:
    """Write each stage's output under ``target``, yielding the stage name and output path as it completes.

    Stages already completed under ``target`` are skipped, so a different corpus or surrogate key needs
    a new target. Each attempt writes to its own directory; failed attempts are ignored but not deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = Folder(spark, target) / name
        attempt_dirs = (stage_dir / attempt for attempt in stage_dir.names("attempt-"))
        output_dir = next(
            (attempt for attempt in attempt_dirs if (attempt / "_SUCCESS").is_file()),
            None,
        )
        if output_dir is None:
            output_dir = stage_dir / f"attempt-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(output_dir.path)
        docs = spark.read.parquet(output_dir.path)
        yield name, output_dir.path


def main(argv: list[str] | None = None) -> None:
    """Run or resume the pipeline, printing each stage's name, row count and output path."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "corpus", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("target", help="the folder for the results of all stages")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    for name, output_path in write_stages(spark, args.corpus, args.target):
        print(
            name,
            spark.read.parquet(output_path).count(),
            output_path,
            sep="\t",
            flush=True,
        )


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if present, from the current text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    main()
