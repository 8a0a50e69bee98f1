"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

See Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001). Each line is labelled good or bad.
Emission scores use features of the line and its neighbours, and learned transition weights link
adjacent labels. A document's quality is the expected fraction of its bytes in good lines.
"""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from wickflow.llm.chains import SequenceBatch, Expectations
from wickflow.llm.columns import annotate, iter_text_chunks
from wickflow.llm.ragged import lengths_to_offsets, parent_indices, sums, to_lists
from wickflow.llm.training import Adam, SampleLimits, sample_labelled_texts, sigmoid
from wickflow.llm.words import TextBuffer, mix_hash, split_words, to_text_buffer

# Byte classes whose frequencies are used as line features. All other ASCII bytes form a final symbol class.
_BYTE_KINDS = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".",
    b",;:'\"()-",
    b"!?",
    b"|/\\<>",
)
_UPPER, _FULL_STOP, _MARK = 1, 4, 6
_NUM_FEATURES = len(_BYTE_KINDS) + 8
# Smoothing terms added to ratio denominators so that short lines do not produce extreme feature values.
_PRIOR_BYTES, _PRIOR_WORDS = 20, 4


class LineFeatures(NamedTuple):
    """Per-line features and byte lengths. ``offsets`` delimits the lines of each text."""

    features: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def describe_lines(column: pa.Array) -> LineFeatures:
    """Split texts after each newline and extract features for each line."""
    data, text_offsets = to_text_buffer(column)
    byte_values = np.frombuffer(data, np.uint8)
    line_offsets = np.union1d(
        text_offsets, np.flatnonzero(byte_values == ord("\n")) + 1
    )
    lengths = np.diff(line_offsets) - (byte_values[line_offsets[1:] - 1] == ord("\n"))
    class_count = len(_BYTE_KINDS) + 1
    class_lookup = np.full(256, class_count - 1, np.uint8)
    for class_id, members in enumerate(_BYTE_KINDS):
        class_lookup[list(members)] = class_id
    byte_classes = np.frombuffer(data.translate(class_lookup.tobytes()), np.uint8)
    counts = np.bincount(
        parent_indices(line_offsets) * class_count + byte_classes,
        minlength=len(lengths) * class_count,
    )

    words = split_words(TextBuffer(data, line_offsets))
    word_counts = np.diff(words.offsets)
    line_word_hashes = mix_hash(words.hashes, parent_indices(words.offsets))
    features = np.column_stack(
        [
            counts.reshape(-1, class_count) / (lengths[:, None] + _PRIOR_BYTES),
            sums(np.diff(line_word_hashes, prepend=0) == 0, words.offsets)
            / (word_counts + _PRIOR_WORDS),
            sums(pd.Index(line_word_hashes).duplicated(), words.offsets)
            / (word_counts + _PRIOR_WORDS),
            np.log1p(lengths),
            np.log1p(lengths / np.maximum(word_counts, 1)),
            word_counts == 0,
            byte_classes[line_offsets[:-1]] == _UPPER,
            np.isin(
                byte_classes[line_offsets[:-1] + np.maximum(lengths, 1) - 1],
                (_FULL_STOP, _MARK),
            ),
        ]
    )
    return LineFeatures(
        features.astype(np.float32),
        lengths,
        np.searchsorted(line_offsets, text_offsets),
    )


@dataclass(frozen=True)
class QualityModel:
    """CRF weights for the standardised features of the current, previous and next line, and for label transitions."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    def score(
        self,
        docs: DataFrame,
        text: str = "text",
        output: str = "score",
        lines: str | None = None,
    ) -> DataFrame:
        """Add a quality score from 0 to 1 and, if ``lines`` names a column, the probability that each line is good.

        Null and newline-only texts score 0. Identical texts get the same score.
        """

        def score_batch(texts: pa.Array) -> list:
            features = describe_lines(texts)
            good_probs = (
                self.expectations(features, SequenceBatch(features.offsets))
                .states[:, 1]
                .clip(0, 1)
            )
            total_bytes = np.maximum(sums(features.lengths, features.offsets), 1)
            quality = (
                sums(good_probs * features.lengths, features.offsets) / total_bytes
            )
            return (
                [quality, to_lists(good_probs, features.offsets)]
                if lines
                else [quality]
            )

        return annotate(
            docs,
            text,
            f"{output} double" + (f", {lines} array<double>" if lines else ""),
            score_batch,
        )

    def log_odds(self, lines: LineFeatures) -> np.ndarray:
        """Return the log-odds that each line is good, before applying transition weights."""
        current, previous, following = (self._standardised(lines) @ self.weights).T
        return (
            self.bias
            + current
            + _shift_lines(previous, lines.offsets, 1)
            + _shift_lines(following, lines.offsets, -1)
        )

    def expectations(
        self, lines: LineFeatures, sequences: SequenceBatch
    ) -> Expectations:
        """Compute forward-backward marginals for the labels bad (0) and good (1)."""
        logits = self.log_odds(lines).clip(-30, 30)
        emissions = sigmoid(np.column_stack([-logits, logits]))
        return sequences.expectations(emissions, np.ones(2), np.exp(self.transitions))

    def gradients(
        self, lines: LineFeatures, sequences: SequenceBatch, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Compute gradients of the negative log-likelihood of ``labels``: expected minus observed feature counts."""
        expected = self.expectations(lines, sequences)
        errors = expected.states[:, 1] - labels
        context_errors = np.column_stack(
            [
                errors,
                _shift_lines(errors, lines.offsets, -1),
                _shift_lines(errors, lines.offsets, 1),
            ]
        )
        label_pairs = np.delete(2 * np.roll(labels, 1) + labels, lines.offsets[:-1])
        observed = np.bincount(label_pairs, minlength=4).reshape(2, 2)
        return [
            self._standardised(lines).T @ context_errors,
            errors.sum(keepdims=True),
            expected.transitions - observed,
        ]

    def _standardised(self, lines: LineFeatures) -> np.ndarray:
        return (lines.features - self.centre) / self.spread


def train(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    limits: SampleLimits = SampleLimits(rows=4000, total_bytes=8 * 2**20),
    steps: int = 150,
    penalty: float = 1e-4,
    transition_penalty: float = 0.1,
    doc_id: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Fit the CRF by maximum likelihood on a sample of the labelled documents, capped by ``limits``.

    Labels are 1 for good and 0 for bad, given either as a per-line array or as one document-level value
    applied to every line. Document-level labels never change within a text, so ``transition_penalty``
    regularises the transitions to stop the model from ruling out label changes. With no labelled text,
    the model predicts 0.5 for every line.
    """
    texts, sample_labels = sample_labelled_texts(
        docs, labels, label, limits, doc_id, text
    )
    parameters = [np.zeros((_NUM_FEATURES, 3)), np.zeros(1), np.zeros((2, 2))]
    if not len(texts):
        return QualityModel(
            np.zeros(_NUM_FEATURES), np.ones(_NUM_FEATURES), *parameters
        )
    features, lengths, offsets = zip(*map(describe_lines, iter_text_chunks(texts)))
    line_counts = np.concatenate([np.diff(chunk_offsets) for chunk_offsets in offsets])
    lines = LineFeatures(
        np.concatenate(features),
        np.concatenate(lengths),
        lengths_to_offsets(line_counts),
    )
    line_labels = _line_labels(sample_labels, line_counts)
    model = QualityModel(
        lines.features.mean(axis=0), lines.features.std(axis=0) + 0.02, *parameters
    )
    sequences = SequenceBatch(lines.offsets)
    optimiser = Adam(parameters, rate=0.2, steps=steps)
    for _ in range(steps):
        grad_terms = zip(
            model.gradients(lines, sequences, line_labels),
            parameters,
            (penalty, 0, transition_penalty),
        )
        optimiser.step(
            [
                grad / len(texts) + l2_penalty * param
                for grad, param, l2_penalty in grad_terms
            ]
        )
    return model


def _line_labels(labels: pa.Array, line_counts: np.ndarray) -> np.ndarray:
    if not pa.types.is_list(labels.type):
        return np.repeat(labels.to_numpy(zero_copy_only=False) > 0, line_counts).astype(
            np.int64
        )
    if (labels.value_lengths().to_numpy() != line_counts).any():
        raise ValueError("an array of labels needs one label for each line of its text")
    return (labels.flatten().to_numpy(zero_copy_only=False) > 0).astype(np.int64)


def _shift_lines(values: np.ndarray, offsets: np.ndarray, shift: int) -> np.ndarray:
    """Shift values to the next line (1) or previous line (-1) within each text, zero-filling at the boundary."""
    shifted = np.roll(values, shift)
    non_empty = np.diff(offsets) > 0
    shifted[(offsets[:-1] if shift > 0 else offsets[1:] - 1)[non_empty]] = 0
    return shifted
