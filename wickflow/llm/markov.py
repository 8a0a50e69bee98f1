"""Text scoring with a hidden Markov language model trained on the full corpus.

Texts are split on ASCII whitespace, A to Z are lower-cased, and an end token is appended. Tokens are
identified by 64-bit hashes. Each of the most frequent tokens has its own symbol with per-state emission
probabilities. The rest share one rare symbol, whose probability is split according to their exact counts.
Those counts stay in a table of any size, so the model held by each task is bounded without dropping any word.

Each Baum-Welch pass computes expected counts per partition and aggregates them in Spark.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickflow.llm.chains import SequenceBatch
from wickflow.llm.columns import (
    annotate,
    iter_text_chunks,
    set_default_arrow_batch_size,
)
from wickflow.llm.ragged import (
    from_lists,
    lengths_to_offsets,
    split_by_size,
    concat_ranges,
    sums,
    to_lists,
)
from wickflow.llm.words import split_words, to_text_buffer
from wickflow.operators.skew import salted_join
from wickflow.workspace import Scratch, materialize

PSEUDO_COUNT = 0.5

_END_TOKEN = 0
_SCORED_BYTES = 2 * 2**20
_COUNTED_BYTES = 12 * 2**20
_CHUNK_TOKENS = 300_000
_TRAINING_RUN_LENGTH = 2048
_WARM_UP_TOKENS = 200_000
_WARM_UP_RUN = 128
_WARM_UP_PASSES = 25


class HmmParameters(NamedTuple):
    """The start, transition and emission arrays of an HMM, as either probabilities or counts."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray


@dataclass(frozen=True)
class SymbolTable:
    """The most frequent tokens and their counts, from a corpus of ``token_count`` tokens (``type_count`` distinct)."""

    tokens: pd.Index
    counts: np.ndarray
    token_count: int
    type_count: int

    @property
    def total(self) -> float:
        """The total smoothed count over all token types, treating unseen tokens as one extra type."""
        return self.token_count + PSEUDO_COUNT * (self.type_count + 1)

    @property
    def weights(self) -> np.ndarray:
        """The smoothed count of each symbol, with the rare symbol at index 0."""
        smoothed_counts = self.counts + PSEUDO_COUNT
        return np.concatenate([[self.total - smoothed_counts.sum()], smoothed_counts])

    def of(self, tokens: np.ndarray) -> np.ndarray:
        """Map each token to its symbol id."""
        return self.tokens.get_indexer(tokens).astype(np.int32) + 1


@dataclass(frozen=True)
class MarkovModel:
    """A trained HMM. ``rare`` holds the rare-token counts and ``history`` the log-likelihood of each pass."""

    symbols: SymbolTable
    parameters: HmmParameters
    rare: DataFrame
    history: tuple[float, ...]

    def score(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return each row's id, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` and ``base_score``.

        ``score`` is the exact log10 probability of the full text under the HMM. ``base_score`` is the
        unigram baseline with the same smoothed counts. A null or empty text is scored as just the end
        token. Duplicate rows and rows with duplicate or null ids are each scored independently.
        """
        symbol_table, (start, transitions, emissions) = self.symbols, self.parameters
        unigram_log_probs = np.log10(symbol_table.weights / symbol_table.total)

        def score_chunk(texts: pa.Array) -> list:
            tokens, offsets = _tokenize(texts)
            symbol_ids = symbol_table.of(tokens)
            log_likelihoods = SequenceBatch(offsets).log_totals(
                emissions.take(symbol_ids, axis=0), start, transitions
            )
            rare_tokens = to_lists(
                tokens[symbol_ids == 0],
                lengths_to_offsets(sums(symbol_ids == 0, offsets)),
            )
            return [
                np.diff(offsets),
                sums(unigram_log_probs[symbol_ids], offsets),
                log_likelihoods / math.log(10),
                rare_tokens,
            ]

        texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
        output_schema = "n_tokens long, base double, model double, rare array<long>"
        scored = annotate(
            texts, "text", output_schema, score_chunk, _SCORED_BYTES
        ).drop("text")
        scored = materialize(
            scored.withColumn("row", F.monotonically_increasing_id()), "likelihoods"
        )

        # Score every rare token as unseen, then add a correction for those with a count in the rare-token table.
        occurrences = scored.select("row", F.explode("rare").alias("token"))
        occurrences = salted_join(occurrences, self.rare, ["token"], spread_by=["row"])
        correction = F.log10(F.col("count") / PSEUDO_COUNT + 1)
        corrections = occurrences.groupBy("row").agg(
            F.count("*").alias("seen"), F.sum(correction).alias("gain")
        )
        scored = (
            scored.withColumn("rare", F.size("rare"))
            .join(corrections, "row", "left")
            .fillna(0, ["seen", "gain"])
        )
        rare_log_prob = F.col("rare") * math.log10(
            PSEUDO_COUNT / symbol_table.weights[0]
        ) + F.col("gain")
        return scored.select(
            F.col("id").alias(doc_id),
            "n_tokens",
            F.expr("n_tokens - rare + seen AS n_known"),
            (F.col("base") + rare_log_prob).alias("base_score"),
            (F.col("model") + rare_log_prob).alias("score"),
        )


def train(
    docs: DataFrame,
    states: int = 8,
    passes: int = 3,
    max_symbols: int = 2**16,
    text: str = "text",
) -> MarkovModel:
    """Build the vocabulary of ``docs`` and run ``passes`` Baum-Welch iterations over the full corpus.

    The parameters are warm-started on about 200,000 tokens, which saves dozens of passes. Long texts
    are split into runs of 2,048 tokens for training. Rows are not deduplicated. A model trained on empty
    input assigns probability 1 to every text.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    texts = docs.select(F.col(text).cast("string").alias("text"))
    partial_counts = texts.mapInArrow(_count_tokens, "token long, count long")
    vocabulary = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")), "vocabulary"
    )
    symbol_table, min_count = _select_top_symbols(vocabulary, max_symbols)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens, offsets in map(_tokenize, iter_text_chunks(batch["text"])):
                yield pa.record_batch(
                    [
                        to_lists(
                            symbol_table.of(tokens),
                            _split_into_runs(offsets, _TRAINING_RUN_LENGTH),
                        )
                    ],
                    ["symbols"],
                )

    with Scratch() as scratch:
        runs = scratch.table(
            texts.mapInArrow(encode_batches, "symbols array<int>"), "symbols"
        )
        parameters, history = _initialize_parameters(runs, symbol_table, states), []
        for _ in range(passes):
            counts, log_likelihood = _corpus_expected_counts(runs, parameters)
            parameters = _estimate_parameters(counts, symbol_table)
            history.append(log_likelihood)
    return MarkovModel(
        symbol_table,
        parameters,
        vocabulary.where(F.col("count") < min_count),
        tuple(history),
    )


def expected_counts(
    symbol_ids: np.ndarray, offsets: np.ndarray, parameters: HmmParameters
) -> tuple[HmmParameters, float]:
    """Run the E-step on non-empty symbol sequences and return their expected counts and log-likelihood."""
    start, transitions, emissions = (values.astype(np.float32) for values in parameters)
    posteriors = SequenceBatch(offsets).expectations(
        emissions.take(symbol_ids, axis=0), start, transitions
    )
    symbol_ids = symbol_ids.astype(np.intp)
    emission_counts = np.column_stack(
        [
            np.bincount(symbol_ids, weights, len(emissions))
            for weights in posteriors.states.T
        ]
    )
    start_counts = posteriors.states[offsets[:-1]].sum(axis=0, dtype=np.float64)
    return (
        HmmParameters(start_counts, posteriors.transitions, emission_counts),
        posteriors.log_totals.sum(),
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(to_text_buffer(texts))
    return np.insert(
        words.hashes, words.offsets[1:], _END_TOKEN
    ), words.offsets + np.arange(len(texts) + 1)


def _split_into_runs(offsets: np.ndarray, max_length: int) -> np.ndarray:
    """Return offsets that split each sequence into runs of at most ``max_length``."""
    run_counts = -(-np.diff(offsets) // max_length)
    return np.append(
        np.repeat(offsets[:-1], run_counts) + max_length * concat_ranges(0, run_counts),
        offsets[-1],
    )


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_text_chunks(batch["text"], _COUNTED_BYTES):
            codes, tokens = pd.factorize(
                np.concatenate(
                    [_tokenize(chunk)[0] for chunk in iter_text_chunks(texts)]
                )
            )
            yield pa.record_batch([tokens, np.bincount(codes)], ["token", "count"])


def _select_top_symbols(
    vocabulary: DataFrame, max_symbols: int
) -> tuple[SymbolTable, int]:
    """Return a table of up to ``max_symbols`` top tokens, excluding singletons, and the minimum count for inclusion."""
    token_count, type_count = vocabulary.agg(F.sum("count"), F.count("*")).first()
    histogram = (
        vocabulary.where("count > 1").groupBy("count").agg(F.count("*").alias("kinds"))
    )
    histogram = histogram.orderBy(F.desc("count")).limit(max_symbols).toArrow()
    eligible_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["kinds"].to_numpy()) <= max_symbols
    ]
    min_count = int(eligible_counts.min(initial=(token_count or 0) + 1))
    top_tokens = vocabulary.where(F.col("count") >= min_count).toArrow()
    top_tokens = top_tokens.sort_by([("count", "descending"), ("token", "ascending")])
    tokens = pd.Index(top_tokens["token"].to_numpy())
    return (
        SymbolTable(
            tokens, top_tokens["count"].to_numpy(), token_count or 0, type_count
        ),
        min_count,
    )


def _initialize_parameters(
    runs: DataFrame, symbol_table: SymbolTable, states: int
) -> HmmParameters:
    """Warm-start with Baum-Welch on a bounded sample. A self-transition bias helps states find topics and languages."""
    sample_hash = F.xxhash64("symbols")
    prefixes = runs.select(F.slice("symbols", 1, _WARM_UP_RUN).alias("symbols"))
    fraction = min(
        1.0,
        _WARM_UP_TOKENS
        * (_TRAINING_RUN_LENGTH / _WARM_UP_RUN)
        / max(1, symbol_table.token_count),
    )
    prefixes = (
        prefixes.where(F.pmod(sample_hash, 2**40) < fraction * 2**40)
        .orderBy(sample_hash)
        .limit(_WARM_UP_TOKENS // _WARM_UP_RUN)
    )
    symbol_ids, offsets = from_lists(prefixes.toArrow()["symbols"].combine_chunks())
    noise = np.random.default_rng(0).gamma(10, size=(len(symbol_table.weights), states))
    parameters = _estimate_parameters(
        HmmParameters(np.ones(states), 1 + 20 * states * np.eye(states), noise),
        symbol_table,
    )
    for _ in range(_WARM_UP_PASSES if len(symbol_ids) else 0):
        parameters = _estimate_parameters(
            expected_counts(symbol_ids, offsets, parameters)[0], symbol_table
        )
    return parameters


def _corpus_expected_counts(
    runs: DataFrame, parameters: HmmParameters
) -> tuple[HmmParameters, float]:
    """Run the E-step over the corpus. Each partition emits only the non-zero rows of its stacked count matrix."""
    num_states = len(parameters.start)
    shape = (2 + num_states + len(parameters.emissions), num_states)
    state_cols = [f"state_{state}" for state in range(num_states)]

    def accumulate_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in batches:
            for chunk in split_by_size(
                batch["symbols"].value_lengths().to_numpy(), _CHUNK_TOKENS
            ):
                counts, log_likelihood = expected_counts(
                    *from_lists(batch["symbols"][chunk]), parameters
                )
                totals += np.vstack([np.full(num_states, log_likelihood), *counts])
        nonzero_rows = np.flatnonzero(totals.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *totals[nonzero_rows].astype(np.float32).T],
            ["row", *state_cols],
        )

    partial_counts = runs.mapInArrow(
        accumulate_counts,
        ", ".join(["row long", *(f"{name} float" for name in state_cols)]),
    )
    with Scratch() as scratch:
        aggregated = scratch.table(
            partial_counts.groupBy("row").sum(*state_cols).toDF("row", *state_cols),
            "counts",
        ).toArrow()
    totals = np.zeros(shape)
    totals[aggregated["row"].to_numpy()] = np.column_stack(
        [aggregated[name].to_numpy() for name in state_cols]
    )
    return HmmParameters(
        totals[1], totals[2 : 2 + num_states], totals[2 + num_states :]
    ), float(totals[0, 0])


def _estimate_parameters(
    counts: HmmParameters, symbol_table: SymbolTable
) -> HmmParameters:
    """Run the M-step, distributing each symbol's smoothed count across states by expected emission counts."""
    start = counts.start + PSEUDO_COUNT
    transitions = counts.transitions + PSEUDO_COUNT
    occupancy = counts.emissions.sum(axis=0) + PSEUDO_COUNT
    state_weights = counts.emissions + PSEUDO_COUNT * occupancy / occupancy.sum()
    emissions = (
        symbol_table.weights[:, None]
        * state_weights
        / state_weights.sum(axis=1, keepdims=True)
    )
    return HmmParameters(
        start / start.sum(),
        transitions / transitions.sum(axis=1, keepdims=True),
        emissions / emissions.sum(axis=0),
    )
