"""Toxicity classification with a factorization machine over hashed terms.

See Rendle, "Factorization Machines" (2010). Each term has a weight and a latent factor vector, and each
pair of terms in a text contributes the dot product of their vectors. An insult combined with the name of
a group can therefore score higher than the two do separately. All pairwise interactions are summed in
time linear in the number of terms.

Terms are words and their prefixes, so the model generalises to word forms absent from the training data.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from wickflow.llm.columns import annotate, iter_text_chunks
from wickflow.llm.ragged import lengths_to_offsets, parent_indices, concat_ranges, sums
from wickflow.llm.training import SampleLimits, sample_labelled_texts, sigmoid
from wickflow.llm.words import (
    NOT_ALPHANUMERIC,
    hash_ranges,
    mix_hash,
    split_words,
    to_text_buffer,
)

_HASH_BITS = 26
_STEM_BYTES = (4, 6)
_BATCH_SIZE = 32
_LEARNING_RATE = 1.0
_FACTOR_LEARNING_RATE = 0.2
# The G statistic at which a term gets half its full scale. One term in 100,000 reaches it by chance.
_SIGNIFICANCE_THRESHOLD = 20
# A term's minimum scale lies between the first two values, reaching the midpoint at this document frequency.
_LEAST_SCALE = 0.02
_COMMON_SCALE = 0.15
_COMMON_TEXTS = 300


class Terms(NamedTuple):
    """The distinct terms of each text and their values, in CSR layout. ``offsets`` delimits each text's terms."""

    numbers: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def of_texts(self, rows: np.ndarray) -> "Terms":
        """Select the terms of the texts at the given row indices."""
        counts = self.offsets[rows + 1] - self.offsets[rows]
        indices = concat_ranges(self.offsets[rows], counts)
        return Terms(
            self.numbers[indices], self.values[indices], lengths_to_offsets(counts)
        )


def hashed_terms(texts: pa.Array) -> Terms:
    """Hash each text's distinct words and stems into buckets, ignoring case.

    A term's value increases with its frequency and decreases slowly with text length.
    """
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    casefolded = to_text_buffer(
        pa.array(
            [text.decode(errors="replace").casefold() for text in encoded],
            pa.large_string(),
        )
    )
    words = split_words(casefolded, NOT_ALPHANUMERIC)
    text_indices = [parent_indices(words.offsets)]
    hashes = [words.hashes]
    for length in _STEM_BYTES:
        long_words = np.flatnonzero(words.ends - words.starts >= length)
        text_indices.append(text_indices[0][long_words])
        hashes.append(
            mix_hash(
                hash_ranges(
                    casefolded.data,
                    words.starts[long_words],
                    words.starts[long_words] + length,
                )
            )
        )
    buckets = np.concatenate(hashes) & (2**_HASH_BITS - 1)
    packed_keys, counts = np.unique(
        np.concatenate(text_indices) << _HASH_BITS | buckets, return_counts=True
    )
    rows = packed_keys >> _HASH_BITS
    values = np.sqrt(counts / np.sqrt(np.diff(words.offsets))[rows]).astype(np.float32)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return Terms((packed_keys & (2**_HASH_BITS - 1)).astype(np.int32), values, offsets)


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine with a scale, weight and factor vector for each hash bucket in its vocabulary."""

    buckets: pd.Index
    scales: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: np.ndarray

    def score(
        self, docs: DataFrame, text: str = "text", output: str = "score"
    ) -> DataFrame:
        """Add a column with the probability that each text is toxic.

        A text with no in-vocabulary terms, such as a null or empty one, is scored from the bias alone.
        Identical texts get identical scores.
        """

        def score_batch(texts: pa.Array) -> list:
            return [sigmoid(self.log_odds(self.known(hashed_terms(texts)))[0])]

        return annotate(docs, text, f"{output} double", score_batch)

    def known(self, terms: Terms) -> Terms:
        """Drop out-of-vocabulary terms, map the rest to model row indices and scale their values."""
        rows = self.buckets.get_indexer(terms.numbers)
        in_vocab = rows >= 0
        rows = rows[in_vocab].astype(np.int32)
        return Terms(
            rows,
            terms.values[in_vocab] * self.scales[rows],
            lengths_to_offsets(sums(in_vocab, terms.offsets)),
        )

    def log_odds(self, terms: Terms) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log-odds and, for each term's gradient, the sum of the other term vectors in its text."""
        vectors = self.factors.take(terms.numbers, axis=0) * terms.values[:, None]
        vector_sums = sums(vectors, terms.offsets)
        other_sums = np.repeat(vector_sums, np.diff(terms.offsets), axis=0) - vectors
        contributions = self.weights[terms.numbers] * terms.values + 0.5 * np.einsum(
            "ij,ij->i", vectors, other_sums
        )
        return (
            self.bias + sums(contributions.astype(np.float64), terms.offsets),
            other_sums,
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    limits: SampleLimits = SampleLimits(
        rows=16_000, total_bytes=32 * 2**20, text_bytes=2**14, balanced=True
    ),
    rank: int = 8,
    max_terms: int = 2**16,
    steps: int = 1500,
    doc_id: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Fit the model with AdaGrad on a sample of labelled documents capped by ``limits``. A label of 1 means toxic.

    The vocabulary is the ``max_terms`` most informative terms. ``rank`` is the factor dimension, and 0
    gives plain logistic regression. Both classes are sampled equally often, so a threshold of 0.5 weights
    false positives and false negatives equally. With no labelled texts, every score is 0.5.
    """
    texts, targets = sample_labelled_texts(docs, labels, label, limits, doc_id, text)
    is_toxic = targets.to_numpy(zero_copy_only=False) > 0
    term_ids, values, offsets = zip(
        *map(hashed_terms, [texts[:0], *iter_text_chunks(texts)])
    )
    counts = np.concatenate([np.diff(chunk_offsets) for chunk_offsets in offsets])
    terms = Terms(
        np.concatenate(term_ids), np.concatenate(values), lengths_to_offsets(counts)
    )
    buckets, scales = _select_terms(terms, is_toxic, max_terms)
    rng = np.random.default_rng(0)
    factors = rng.normal(0, 0.05, (len(buckets), rank)).astype(np.float32)
    model = ToxicityModel(
        pd.Index(buckets),
        scales,
        np.zeros(len(buckets), np.float32),
        factors,
        np.zeros(1),
    )
    if len(texts):
        sample_weights = 1 / np.where(is_toxic, is_toxic.sum(), (~is_toxic).sum())
        batches = rng.choice(
            len(texts), (steps, _BATCH_SIZE), p=sample_weights / sample_weights.sum()
        )
        _run_adagrad(model, model.known(terms), is_toxic, batches)
    return model


def _select_terms(
    terms: Terms, is_toxic: np.ndarray, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the buckets to train on, each with a scale that increases with its G statistic against the label.

    Terms far outnumber the sampled texts, so without scaling the model would overfit by memorising
    the rare words of toxic texts. Common words do not carry that risk, so they keep enough scale
    to learn interactions between terms that are individually uninformative.
    """
    codes, buckets = pd.factorize(terms.numbers)
    in_toxic_text = np.repeat(is_toxic, np.diff(terms.offsets))
    observed = np.array(
        [
            np.bincount(codes[mask], minlength=len(buckets))
            for mask in (~in_toxic_text, in_toxic_text)
        ]
    )
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / max(1, len(codes))
    g_statistic = 2 * (
        observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
    ).sum(axis=0)
    candidates = np.flatnonzero(observed.sum(axis=0) > 1)
    selected = candidates[
        np.argsort(
            -(g_statistic + np.log(observed.sum(axis=0)))[candidates], kind="stable"
        )[:max_terms]
    ]
    scales = g_statistic[selected] ** 2 / (
        g_statistic[selected] ** 2 + _SIGNIFICANCE_THRESHOLD**2
    )
    doc_freq = observed.sum(axis=0)[selected]
    min_scales = _LEAST_SCALE + (_COMMON_SCALE - _LEAST_SCALE) * doc_freq / (
        doc_freq + _COMMON_TEXTS
    )
    return buckets[selected], np.maximum(scales, min_scales).astype(np.float32)


def _run_adagrad(
    model: ToxicityModel, terms: Terms, is_toxic: np.ndarray, batches: np.ndarray
) -> None:
    """Take one AdaGrad step on the log loss per batch of text indices, updating only the terms in that batch."""
    grad_sq_sums = np.full(
        (len(model.weights), 1 + model.factors.shape[1]), 0.01, np.float32
    )
    bias_grad_sq_sum = 1.0
    for rows in batches:
        batch = terms.of_texts(rows)
        log_odds, other_sums = model.log_odds(batch)
        errors = sigmoid(log_odds) - is_toxic[rows]
        weight_grads = (
            np.repeat(errors, np.diff(batch.offsets)) * batch.values
        ).astype(np.float32)
        codes, active_terms = pd.factorize(batch.numbers)
        gradients = np.column_stack(
            [
                np.bincount(codes, weight_grads * multiplier)
                for multiplier in (1, *other_sums.T)
            ]
        )
        grad_sq_sums[active_terms] = active_sq_sums = (
            grad_sq_sums[active_terms] + gradients**2
        )
        updates = gradients / np.sqrt(active_sq_sums)
        model.weights[active_terms] -= _LEARNING_RATE * updates[:, 0]
        model.factors[active_terms] -= _FACTOR_LEARNING_RATE * updates[:, 1:]
        bias_grad_sq_sum += errors.sum() ** 2
        model.bias[0] -= _LEARNING_RATE * errors.sum() / np.sqrt(bias_grad_sq_sum)
