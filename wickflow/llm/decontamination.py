"""Benchmark decontamination using a generalised suffix automaton.

The automaton accepts every contiguous word sequence of every benchmark item. Streaming a document
through it gives the longest match ending at each word. See Blumer et al., "The Smallest
Automaton Recognizing the Subwords of a Text" (1985).

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased, so
differences in punctuation and spacing do not prevent a match.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickflow.llm.columns import (
    annotate,
    replace_spans,
    document_key,
    unique_column_name,
)
from wickflow.llm.grouping import join_document_results
from wickflow.llm.words import NOT_ALPHANUMERIC, WordSpans, split_words, to_text_buffer
from wickflow.workspace import Scratch, materialize

_SPAN_SCHEMA = "struct<start_word: int, end_word: int, start_byte: int, end_byte: int>"


@dataclass(frozen=True)
class OverlapConfig:
    """Match thresholds and shard size for benchmark overlap detection.

    A match qualifies if it has at least ``words`` words or covers the fraction ``coverage`` of its
    benchmark item. A *window* is an n-gram of an item with exactly that minimum length.

    The benchmark is split into shards of about ``shard_bytes``. Each shard is sent to every task,
    uses up to 100 times its size in memory there, and requires one scan of the documents.
    """

    words: int = 10
    coverage: float = 1.0
    shard_bytes: int = 2 * 2**20

    def window(self, item_word_count: int) -> int:
        """Return the window size, in words, for an item of the given length."""
        return max(1, min(self.words, math.ceil(self.coverage * item_word_count)))


class SuffixAutomaton:
    """Minimal automaton accepting all substrings of the input sequences. State 0 is the empty match."""

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        for sequence in sequences:
            reduce(self._extend, sequence, 0)

    def stream(self, symbols: Sequence[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each symbol."""
        transitions = self.moves
        suffix_links = self.links
        lengths = self.lengths
        state = length = 0
        for symbol in symbols:
            while state and symbol not in transitions[state]:
                state = suffix_links[state]
                length = lengths[state]
            if symbol in transitions[state]:
                state = transitions[state][symbol]
                length = length + 1
            yield state, length

    def state_of(self, substring: Sequence[int]) -> int:
        """Return the state reached by ``substring``, which must occur in one of the input sequences."""
        return reduce(lambda state, symbol: self.moves[state][symbol], substring, 0)

    def _extend(self, last_state: int, symbol: int) -> int:
        if symbol in self.moves[last_state]:
            return self._exact_successor(last_state, symbol)
        new_state = self._add({}, 0, self.lengths[last_state] + 1)
        state = last_state
        while state >= 0 and symbol not in self.moves[state]:
            self.moves[state][symbol] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_successor(state, symbol)
        return new_state

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Return the next state for ``symbol``, cloning it if it also represents longer matches."""
        target = self.moves[state][symbol]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self.links[target] = self._add(
            dict(self.moves[target]), self.links[target], self.lengths[state] + 1
        )
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.links[state]
        return clone

    def _add(self, transitions: dict[int, int], suffix_link: int, length: int) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.lengths.append(length)
        return len(self.links) - 1


class WindowFinder:
    """Match texts against benchmark items, using a suffix automaton with each window's end state marked."""

    def __init__(self, items: pa.Table, config: OverlapConfig):
        words = split_words(
            to_text_buffer(items["text"].combine_chunks()), NOT_ALPHANUMERIC
        )
        symbols, vocabulary = pd.factorize(words.hashes)
        sequences = [part.tolist() for part in np.split(symbols, words.offsets[1:-1])]
        self._vocabulary = pd.Index(vocabulary)
        self._pairs = pd.Index(self._pair_codes(symbols)).unique()
        self._automaton = automaton = SuffixAutomaton(sequences)
        self._shortest = min(
            (config.window(len(sequence)) for sequence in sequences if sequence),
            default=1,
        )

        self._windows: dict[int, dict[int, set]] = {}
        for item_id, sequence in zip(items["item_id"].to_pylist(), sequences):
            window_size = config.window(len(sequence))
            for start in range(len(sequence) - window_size + 1):
                state = automaton.state_of(sequence[start : start + window_size])
                self._windows.setdefault(state, {}).setdefault(window_size, set()).add(
                    item_id
                )

        self._nearest_marked = [0] * len(automaton.links)
        for state in np.argsort(automaton.lengths)[1:].tolist():
            marked_ancestor = self._nearest_marked[automaton.links[state]]
            self._nearest_marked[state] = (
                state if state in self._windows else marked_ancestor
            )

    def __call__(self, texts: pa.Array) -> list[dict]:
        """Return each text's word count, longest qualifying match, merged spans and matched item ids."""
        text_buffer = to_text_buffer(texts)
        words = split_words(text_buffer, NOT_ALPHANUMERIC)
        results = [
            {"n_words": count, "longest_match": 0, "spans": [], "item_ids": []}
            for count in np.diff(words.offsets).tolist()
        ]
        spans = defaultdict(list)
        windows = defaultdict(set)
        for row, end, length, state, window_size in self._occurrences(words):
            start = end - window_size
            while spans[row] and spans[row][-1][1] >= start:
                start = min(start, spans[row].pop()[0])
            spans[row].append((start, end))
            windows[row].add((state, window_size))
            results[row]["longest_match"] = max(results[row]["longest_match"], length)
        for row, merged_spans in spans.items():
            word_base, byte_base = words.offsets[row], text_buffer.offsets[row]
            results[row]["spans"] = [
                (
                    start - word_base,
                    end - word_base,
                    words.starts[start] - byte_base,
                    words.ends[end - 1] - byte_base,
                )
                for start, end in merged_spans
            ]
            item_ids = set().union(
                *(
                    self._windows[state][window_size]
                    for state, window_size in windows[row]
                )
            )
            results[row]["item_ids"] = sorted(item_ids - {None})
        return results

    def _pair_codes(self, symbols: np.ndarray) -> np.ndarray:
        return (symbols[:-1] + 1) * (len(self._vocabulary) + 1) + symbols[1:] + 1

    def _occurrences(
        self, words: WordSpans
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (row, end position, longest match length, state, window size) for each matched window.

        A match cannot contain a bigram that is absent from the benchmark items. Texts are split into
        segments at those bigrams, and segments shorter than the smallest window are skipped.
        """
        symbols = self._vocabulary.get_indexer(words.hashes)
        continues_segment = np.zeros(len(symbols) + 1, np.bool_)
        continues_segment[1:-1] = (
            self._pairs.get_indexer(self._pair_codes(symbols)) >= 0
        )
        continues_segment[words.offsets] = False
        boundaries = np.flatnonzero(~continues_segment)
        is_candidate = (np.diff(boundaries) >= self._shortest) & (
            symbols[boundaries[:-1]] >= 0
        )
        starts = boundaries[:-1][is_candidate]
        ends = boundaries[1:][is_candidate]
        rows = np.searchsorted(words.offsets, starts, side="right") - 1
        nearest_marked = self._nearest_marked
        suffix_links = self._automaton.links
        for row, start, end in zip(rows.tolist(), starts.tolist(), ends.tolist()):
            for match_end, (state, length) in enumerate(
                self._automaton.stream(symbols[start:end].tolist()), start + 1
            ):
                while state := nearest_marked[state]:
                    for window_size in self._windows[state]:
                        if window_size <= length:
                            yield row, match_end, length, state, window_size
                    state = suffix_links[state]


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark``, which has ``item_id`` and ``text`` columns.

    Adds ``n_words`` (total words), ``n_hit`` (words within a matched window), ``spans`` (matched word
    and UTF-8 byte ranges), ``item_ids`` (matched items, as sorted strings) and ``longest_match``
    (length in words of the longest match ending in a window).

    Null or empty text has zero words, in both documents and items. Items with a null id are matched
    but omitted from ``item_ids``, and duplicate ids are listed once. Duplicate rows get identical results.
    """
    match_col = unique_column_name(docs, "_found")
    columns = {
        name: F.col(match_col)[name]
        for name in ("n_words", "longest_match", "spans", "item_ids")
    }
    annotated = _add_benchmark_matches(docs, benchmark, config, doc_id, text, match_col)
    return annotated.withColumns(
        {**columns, "n_hit": _count_matched_words(F.col(match_col)["spans"])}
    ).drop(match_col)


def remove_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    max_overlap_ratio: float = 0.5,
    placeholder: str = "[removed]",
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Redact the spans from :func:`find_overlaps` and drop rows with over ``max_overlap_ratio`` of words matched.

    Each span is replaced by ``placeholder`` so that the surrounding words cannot form a new match.
    Rows without matches, including those with null text, are unchanged.
    """
    match_col = unique_column_name(docs, "_found")
    annotated = _add_benchmark_matches(docs, benchmark, config, doc_id, text, match_col)
    spans = F.col(match_col)["spans"]
    filtered_docs = annotated.where(
        _count_matched_words(spans) <= max_overlap_ratio * F.col(match_col)["n_words"]
    )
    return replace_spans(filtered_docs, text, spans, placeholder).drop(match_col)


def _count_matched_words(spans: Column) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end_word"] - span["start_word"],
    )


def _add_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig,
    doc_id: str,
    text: str,
    match_col: str,
) -> DataFrame:
    """Add match results as the struct column ``match_col``. A single-shard benchmark avoids shuffling ``docs``."""
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    ).dropna(subset="text")
    items = items.distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws("", "item_id", "text")))).first()[0]
        or 0
    )
    shard_count = max(1, math.ceil(total_bytes / config.shard_bytes))
    schema = f"{match_col} struct<n_words: long, longest_match: long, spans: array<{_SPAN_SCHEMA}>, item_ids: array<string>>"

    def match_shard(shard: int) -> DataFrame:
        shard_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), shard_count) == shard
        )
        finder = WindowFinder(shard_items.toArrow(), config)
        return annotate(docs, text, schema, lambda texts: [finder(texts)])

    if shard_count == 1:
        return match_shard(0)
    join_key = unique_column_name(docs, "_key")
    shard_results = []
    with Scratch() as scratch:
        for shard in range(shard_count):
            matches = match_shard(shard).select(
                document_key(doc_id, text).alias("key"), f"{match_col}.*"
            )
            # Keep all rows from the first scan to get word counts for documents with no matches.
            shard_results.append(
                scratch.table(
                    matches.where("size(spans) > 0") if shard else matches, "hits"
                )
            )
        merged = materialize(
            _merge_shards(reduce(DataFrame.union, shard_results).distinct()).toDF(
                join_key, match_col
            ),
            "overlaps",
        )
    return join_document_results(
        docs.withColumn(join_key, document_key(doc_id, text)), merged, join_key, "inner"
    ).drop(join_key)


def _merge_shards(matches: DataFrame) -> DataFrame:
    """Aggregate per-shard matches into one row per document, merging overlapping or adjacent spans."""
    window_spec = Window.partitionBy("key").orderBy("start_word", "end_word")
    prev_max_end = F.max("end_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = matches.select("key", F.inline("spans"))
    spans = spans.withColumn(
        "opens", F.coalesce(F.col("start_word") > prev_max_end, F.lit(True))
    )
    span_bounds = [
        F.min("start_word"),
        F.max("end_word"),
        F.min("start_byte"),
        F.max("end_byte"),
    ]
    spans = spans.withColumn("number", F.count_if("opens").over(window_spec)).groupBy(
        "key", "number"
    )
    spans = spans.agg(F.struct(*span_bounds).cast(_SPAN_SCHEMA).alias("span"))
    spans = spans.groupBy("key").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )
    doc_stats = matches.groupBy("key").agg(
        F.max("n_words").alias("n_words"),
        F.max("longest_match").alias("longest_match"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias(
            "item_ids"
        ),
    )
    spans_or_empty = F.coalesce("spans", F.array()).alias("spans")
    return doc_stats.join(spans, "key", "left").select(
        "key", F.struct("n_words", "longest_match", spans_or_empty, "item_ids")
    )
