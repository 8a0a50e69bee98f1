"""Corpus-wide deduplication of lines or paragraphs.

Text units are normalised and hashed, and only their digests are shuffled. The first occurrence of each
digest is found with partial aggregation, so even a line present in a third of the corpus causes no skew.

Line matching misses passages pasted into the middle of a line, so selected word n-grams are also treated
as units. A second, smaller pass compares every n-gram near the boundaries of the first-pass matches, in
both the duplicate and the original, to extend each match to the full passage.
"""

import re
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickflow.llm.columns import (
    CHUNK_BYTES,
    annotate,
    replace_spans,
    document_key,
    unique_column_name,
)
from wickflow.llm.grouping import salted_join, join_document_results
from wickflow.llm.passages import Passages
from wickflow.llm.ragged import split_by_size, to_lists
from wickflow.llm.words import TextBuffer, to_text_buffer
from wickflow.workspace import Scratch, materialize

LINE_SEPARATOR = re.compile(rb"\n\s*\n|\n")
PARAGRAPH_SEPARATOR = re.compile(rb"\n\s*\n")

_SPAN_FIELDS = ("start", "end", "start_byte", "end_byte")
_INT_FIELDS = ("check", "words", "word", *_SPAN_FIELDS)
_UNITS_SCHEMA = (
    "array<struct<digest: long, "
    + ", ".join(f"{name}: int" for name in _INT_FIELDS)
    + ">>"
)
# For n-grams, ``word`` holds the index of the first word. Lines use this sentinel instead.
_LINE_SENTINEL = -1


def remove_repeats(
    docs: DataFrame,
    separator: re.Pattern = LINE_SEPARATOR,
    min_words: int = 1,
    passage_words: int | None = 50,
    rank: Column | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the first occurrence of each text unit and remove its duplicates, including their trailing separators.

    Matching ignores differences in case, spacing and Unicode compatibility forms. Occurrences are ordered
    by ascending ``rank`` (the id by default, nulls last), then by id, then by position in the text.
    By default, duplicate lines of any length are removed. Raise ``min_words`` to ignore coincidental matches:
    runs of duplicate lines with fewer words are kept. Words are split on whitespace, so this option only
    suits space-delimited scripts.

    Duplicate passages of at least ``passage_words`` words are removed in full, even within lines, although
    some boundary words may remain where different duplicates overlap in earlier texts. Passages shorter
    than three fifths of that length are kept. Pass ``None`` to deduplicate only whole lines or paragraphs.

    Returns every row with its deduplicated text, ``removed_chars`` and ``removed_spans``. Each span holds
    its ``start`` and ``end`` offsets in the original text, in both characters and bytes.

    Null texts and blank units are preserved, and a fully removed text becomes empty. Rows with the same
    id and text are treated as one document and get identical results. Remaining ties are broken by digest.
    """
    key_col = unique_column_name(docs, "_key")
    rank = F.col(doc_id) if rank is None else rank
    sort_key = F.struct(
        F.isnull(rank).alias("unranked"), rank.alias("rank"), F.col(doc_id).alias("id")
    )
    texts_df = docs.select(sort_key, document_key(doc_id, text), text).toDF(
        "order", "key", "text"
    )
    passages = Passages(passage_words) if passage_words else None

    def extract_units(chunk: pa.Array) -> list:
        buffer = to_text_buffer(chunk)
        lines = _extract_line_units(buffer, separator)
        return [
            _to_unit_arrays(
                buffer,
                (
                    np.concatenate([lines, passages.chosen_stretches(buffer)])
                    if passages
                    else lines
                ),
            )
        ]

    with Scratch() as scratch:
        duplicates_df = _find_duplicate_units(
            annotate(texts_df, "text", f"units {_UNITS_SCHEMA}", extract_units).drop(
                "text"
            ),
            scratch,
        )
        if passages:
            boundaries_df = join_document_results(
                texts_df,
                scratch.table(
                    _find_boundary_regions(duplicates_df, passages), "fringes"
                ),
                "key",
                "inner",
            )
            duplicates_df = duplicates_df.union(
                _find_duplicate_units(
                    _extract_boundary_units(boundaries_df, passages), scratch
                )
            )
        spans_df = materialize(
            _merge_into_spans(duplicates_df, min_words), "repeats"
        ).toDF(key_col, "removed_spans")

    keyed_df = docs.drop("removed_spans").withColumn(
        key_col, document_key(doc_id, text)
    )
    joined_df = join_document_results(keyed_df, spans_df, key_col, "left").drop(key_col)
    spans = F.coalesce("removed_spans", F.array())
    removed_chars = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return replace_spans(joined_df, text, spans).withColumns(
        {"removed_spans": spans, "removed_chars": removed_chars}
    )


def _find_duplicate_units(hashed_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the units that duplicate an earlier unit. Digests are counted first, so only repeated ones are ranked."""
    with Scratch() as staging:
        hashed_df = staging.table(
            hashed_df.withColumn("row", F.monotonically_increasing_id()), "units"
        )
        units_df = hashed_df.select("row", F.inline("units"))
        counts_df = staging.table(
            units_df.groupBy("digest")
            .agg(F.count("*").alias("size"))
            .where("size > 1"),
            "digests",
        )
        repeated_df = salted_join(units_df, counts_df, "digest", spread_by="row").join(
            hashed_df.drop("units"), "row"
        )
        repeated_df = staging.table(
            repeated_df.drop("size").withColumn("unit", F.struct("digest", "check")),
            "repeated-units",
        )
        staging.free(hashed_df, counts_df)
        originals_df = repeated_df.groupBy("unit").agg(
            F.min(F.struct("order", "key", "end", "word")), F.count("*")
        )
        originals_df = staging.table(
            originals_df.toDF("unit", "first", "size"), "first-units"
        )
        duplicates_df = salted_join(
            repeated_df, originals_df, "unit", spread_by="row"
        ).where("key != first.key OR start >= first.end")
        original = F.struct("first.key", "first.word").alias("original")
        return scratch.table(
            duplicates_df.select("key", "words", "word", *_SPAN_FIELDS, original),
            "later-units",
        )


def _find_boundary_regions(duplicates_df: DataFrame, passages: Passages) -> DataFrame:
    """Find the regions bordering each run of duplicate n-grams and its original, as ``first_words`` indices per document."""
    window = Window.partitionBy("key").orderBy("word")
    word_idx = F.col("word")
    is_run_start = F.coalesce(
        word_idx - F.lag(word_idx).over(window) > passages.length, F.lit(True)
    )
    is_run_end = F.coalesce(
        F.lead(word_idx).over(window) - word_idx > passages.length, F.lit(True)
    )
    shifts = F.array(F.when(is_run_start, -passages.reach), F.when(is_run_end, 0))
    shifts_df = (
        duplicates_df.where(word_idx != _LINE_SENTINEL)
        .withColumn("shift", shifts)
        .withColumn("shift", F.explode("shift"))
    )
    positions_df = shifts_df.dropna(subset="shift").select(
        "shift", F.inline(F.array(F.struct("key", "word"), "original"))
    )
    positions_df = positions_df.select(
        "key", (word_idx + F.col("shift")).alias("word")
    ).distinct()
    return positions_df.groupBy("key").agg(F.collect_list("word").alias("first_words"))


def _extract_boundary_units(boundaries_df: DataFrame, passages: Passages) -> DataFrame:
    """Replace the ``text`` and ``first_words`` columns with all n-grams in each document's boundary regions."""

    @F.arrow_udf(_UNITS_SCHEMA)
    def extract_ngrams(texts: pa.Array, first_words: pa.Array) -> pa.Array:
        unit_arrays = []
        for chunk in split_by_size(pc.binary_length(texts).to_numpy(), CHUNK_BYTES):
            buffer = to_text_buffer(texts[chunk])
            unit_arrays.append(
                _to_unit_arrays(
                    buffer, passages.stretches_from(buffer, first_words[chunk])
                )
            )
        return pa.concat_arrays(unit_arrays)

    return boundaries_df.select(
        "order",
        "key",
        extract_ngrams(F.col("text").cast("string"), "first_words").alias("units"),
    )


def _merge_into_spans(units_df: DataFrame, min_words: int) -> DataFrame:
    """Merge each document's adjacent and overlapping units into spans, and collect those that meet ``min_words``."""
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    units_df = (
        units_df.select("key", "words", *_SPAN_FIELDS)
        .distinct()
        .withColumn("opens", F.col("start") > prev_max_end)
    )
    runs = units_df.withColumn("run", F.count_if("opens").over(window)).groupBy(
        "key", "run"
    )
    span = F.struct(
        *(
            (F.min if name.startswith("start") else F.max)(name).alias(name)
            for name in _SPAN_FIELDS
        )
    )
    spans_df = runs.agg(span.alias("span"), F.sum("words").alias("words")).where(
        F.col("words") >= min_words
    )
    return spans_df.groupBy("key").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )


def _to_unit_arrays(texts: TextBuffer, unit_rows: np.ndarray) -> pa.Array:
    """Convert line or n-gram rows into one list of unit structs per text, with offsets relative to that text."""
    starts, ends, word_counts, first_words, digests, checksums = unit_rows[
        np.argsort(unit_rows[:, 0])
    ].T
    doc_starts = texts.offsets[np.searchsorted(texts.offsets, starts, side="right") - 1]
    continuation_offsets = np.flatnonzero(np.frombuffer(texts.data, np.uint8) >> 6 == 2)
    start_char, end_char, base_char = (
        pos - np.searchsorted(continuation_offsets, pos)
        for pos in (starts, ends, doc_starts)
    )
    int_fields = (
        checksums,
        word_counts,
        first_words,
        start_char - base_char,
        end_char - base_char,
        starts - doc_starts,
        ends - doc_starts,
    )
    fields = [digests, *(values.astype(np.int32) for values in int_fields)]
    units = pa.StructArray.from_arrays(fields, ["digest", *_INT_FIELDS])
    return to_lists(units, np.searchsorted(starts, texts.offsets))


def _extract_line_units(texts: TextBuffer, separator: re.Pattern) -> np.ndarray:
    """Return one row per non-blank line or paragraph, in the same layout as n-gram rows."""
    spans = []
    digests = []
    offsets = texts.offsets.tolist()
    for start, doc_end in zip(offsets, offsets[1:]):
        for end in [
            *(match.end() for match in separator.finditer(texts.data, start, doc_end)),
            doc_end,
        ]:
            line = texts.data[start:end].decode(errors="replace")
            if words := unicodedata.normalize("NFKC", line).casefold().split():
                spans.append((start, end, len(words), _LINE_SENTINEL))
                digests.append(xxhash.xxh3_128_digest(" ".join(words).encode()))
            start = end
    hashes = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
    return np.hstack([np.array(spans, np.int64).reshape(-1, 4), hashes])
