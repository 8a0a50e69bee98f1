"""Word n-gram fingerprints for detecting duplicate passages regardless of line boundaries.

N-grams are selected by hash, as in Schleimer, Wilkerson and Aiken, "Winnowing" (2003), so all copies of
a passage produce the same fingerprints. Each n-gram is returned as a row of start byte, end byte, word
count, index of its first word within the text, and two hashes.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wickflow.llm.ragged import from_lists, parent_indices
from wickflow.llm.words import TextBuffer, WordSpans, mix_hash, split_words


@dataclass(frozen=True)
class Passages:
    """Fingerprint extractor for passages of at least ``words`` words."""

    words: int

    @property
    def length(self) -> int:
        """The n-gram size in words: three fifths of the minimum passage length, rounded up."""
        return -(-3 * self.words // 5)

    @property
    def reach(self) -> int:
        """The maximum number of words a passage can extend beyond its outermost fingerprint."""
        return self.words - self.length

    def chosen_stretches(self, texts: TextBuffer) -> np.ndarray:
        """Select the n-gram with the minimum hash in each passage-length window."""
        words = split_words(texts)
        window_size = self.reach + 1
        if len(words.hashes) < self.words:
            return np.zeros((0, 6), np.int64)
        hashes = self._hashes(words)
        # Give n-grams that cross a document boundary a sentinel hash so they are never selected.
        positions = np.arange(len(hashes))
        sentinel = np.iinfo(np.int64).min
        doc_ends = np.repeat(words.offsets[1:], np.diff(words.offsets))[positions]
        hashes = np.where(positions + self.length > doc_ends, sentinel, hashes)
        minima = np.pad(
            _sliding_reduce(hashes, window_size, np.minimum),
            self.reach,
            constant_values=sentinel,
        )
        is_candidate = (np.diff(hashes, prepend=sentinel) != 0) | (
            positions % window_size == 0
        )
        selected = np.flatnonzero(
            (hashes == _sliding_reduce(minima, window_size, np.maximum))
            & (hashes != sentinel)
            & is_candidate
        )
        return self._rows(texts, words, selected, hashes)

    def stretches_from(self, texts: TextBuffer, first_words: pa.Array) -> np.ndarray:
        """Return all n-grams starting at, or up to ``reach`` words after, an index in each text's ``first_words``."""
        words, (starts, offsets) = split_words(texts), from_lists(first_words)
        doc_idx = parent_indices(offsets)[:, None]
        positions = starts[:, None] + np.arange(self.reach + 1)
        in_bounds = (positions >= 0) & (
            positions + self.length <= np.diff(words.offsets)[doc_idx]
        )
        return self._rows(
            texts,
            words,
            np.unique((words.offsets[doc_idx] + positions)[in_bounds]),
            self._hashes(words),
        )

    def _hashes(self, words: WordSpans) -> np.ndarray:
        return _sliding_reduce(
            words.hashes, self.length, lambda left, right: mix_hash(left) + right
        )

    def _rows(
        self,
        texts: TextBuffer,
        words: WordSpans,
        first_idx: np.ndarray,
        hashes: np.ndarray,
    ) -> np.ndarray:
        last_idx = first_idx + self.length - 1
        doc_idx = np.searchsorted(words.offsets, first_idx, side="right") - 1
        ends = words.ends[last_idx] + (
            np.frombuffer(texts.data + b"\0", np.uint8)[words.ends[last_idx]]
            == ord(" ")
        )
        span = words.starts[first_idx], np.minimum(ends, texts.offsets[doc_idx + 1])
        digests = hashes[first_idx], words.hashes[first_idx] - mix_hash(
            words.hashes[last_idx]
        )
        return np.column_stack(
            [
                *span,
                np.full(len(first_idx), self.length),
                first_idx - words.offsets[doc_idx],
                *digests,
            ]
        )


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values
