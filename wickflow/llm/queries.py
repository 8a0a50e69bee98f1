"""Predefined queries over a directory with the ``documents``, ``labels``, ``benchmark`` and ``embeddings`` tables.

Queries that train a model reserve one fold of the documents for evaluation, flagged as ``held_out``.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickflow.llm import language, markov, quality, toxicity
from wickflow.llm.decontamination import find_overlaps
from wickflow.llm.jaccard import similarity_classes
from wickflow.llm.neighbours import duplicate_classes
from wickflow.llm.packing import pack_documents
from wickflow.llm.repeated_lines import remove_repeats
from wickflow.llm.surrogates import replace_entities
from wickflow.llm.tokens import read_tokenizer
from wickflow.sources.inputs import get_input_path, spread

SURROGATE_KEY_SETTING = "spark.wickflow.surrogateSecret"
MIN_QUALITY = 0.7
MIN_TOXICITY = 0.5
TOKENIZER = "byte_bpe_50k.json"

_LOG = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(get_input_path(data_dir, name))


def surrogate_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymisation secret, falling back to a public default suitable only for testing."""
    secret = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not secret:
        _LOG.warning(
            "%s is not set, so anybody can check a guess against the surrogates",
            SURROGATE_KEY_SETTING,
        )
    return (secret or "trial").encode()


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    clusters_df = similarity_classes(_read_texts(spark, data_dir))
    return clusters_df.select(
        "doc_id", "n_shingles", "component_id", "representative_id"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by the fraction of its bytes in good lines, and flag those that meet ``MIN_QUALITY``."""
    held_out = _fold(4, 2)
    labels_df = read_table(spark, data_dir, "labels").where(~held_out)
    model = quality.train(read_table(spark, data_dir, "documents"), labels_df)
    return _threshold_scores(
        model.score(_read_texts(spark, data_dir)), held_out, MIN_QUALITY
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and credentials in each document with surrogate values."""
    texts_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymised_df = replace_entities(
        texts_df, surrogate_key(spark), report="replaced_kinds"
    )
    return pseudonymised_df.withColumn(
        "n_replaced", F.size("replaced_kinds").cast("long")
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and passages across the corpus, returning the cleaned texts and removed spans."""
    return remove_repeats(_read_texts(spark, data_dir)).select(
        "doc_id", "text", "removed_chars", "removed_spans"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    held_out = _fold(5, 0)
    labels_df = read_table(spark, data_dir, "labels").where(~held_out)
    model = toxicity.train(read_table(spark, data_dir, "documents"), labels_df)
    return _threshold_scores(
        model.score(_read_texts(spark, data_dir)), held_out, MIN_TOXICITY
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log10 probability under a hidden Markov model of the corpus and a unigram baseline."""
    texts_df = _read_texts(spark, data_dir)
    held_out = _fold(5, 1)
    model = markov.train(texts_df.where(~held_out))
    train_tokens = F.lit(model.symbols.token_count).cast("long").alias("train_tokens")
    return model.score(texts_df).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label using a cosine similarity threshold of 0.98."""
    return duplicate_classes(read_table(spark, data_dir, "embeddings"), within="label")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the corpus's language labels."""
    held_out = _fold(4, 2)
    model = language.train(read_table(spark, data_dir, "documents").where(~held_out))
    return model.predict(_read_texts(spark, data_dir)).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    pieces_df = pack_documents(_read_texts(spark, data_dir), read_tokenizer(TOKENIZER))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure contamination per document: the words covered by benchmark 10-grams and the number of items matched."""
    return find_overlaps(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def _fold(num_folds: int, fold_idx: int) -> Column:
    """Return a ``held_out`` flag for rows whose id hashes to the given fold. Null ids belong to no fold."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold_idx)
        .alias("held_out")
    )


def _threshold_scores(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    return scored_df.select(
        "doc_id",
        held_out,
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
