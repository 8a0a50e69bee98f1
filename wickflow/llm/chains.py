"""The scaled forward-backward algorithm, vectorized over a batch of variable-length sequences.

See Rabiner, "A Tutorial on Hidden Markov Models" (1989). It supports both hidden Markov models and
linear-chain random fields, since neither the emission nor the transition weights need to sum to one.
"""

from typing import NamedTuple

import numpy as np

from wickflow.llm.ragged import lengths_to_offsets, parent_indices, concat_ranges, sums


class Expectations(NamedTuple):
    """Posterior state probabilities per position, expected transition counts and per-sequence log normalizers."""

    states: np.ndarray
    transitions: np.ndarray
    log_totals: np.ndarray


class SequenceBatch:
    """Sequences defined by offsets, packed in time-major order so that each time step is one contiguous slice."""

    def __init__(self, offsets: np.ndarray):
        lengths = np.diff(offsets)
        ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        steps = concat_ranges(0, lengths)
        step_offsets = lengths_to_offsets(np.bincount(steps, minlength=1))
        self._offsets = offsets
        self._edges = step_offsets.tolist()
        self._places = step_offsets[steps] + ranks[parent_indices(offsets)]
        self._order = np.empty_like(self._places)
        self._order[self._places] = np.arange(len(steps))

    def log_totals(
        self, emissions: np.ndarray, initial: np.ndarray, transitions: np.ndarray
    ) -> np.ndarray:
        """Return each sequence's log normalizer: the natural log of the total weight of all state paths."""
        return self._log_totals(
            self._forward(emissions.take(self._order, axis=0), initial, transitions)
        )

    def expectations(
        self, emissions: np.ndarray, initial: np.ndarray, transitions: np.ndarray
    ) -> Expectations:
        """Compute state posteriors and expected transition counts, given one row of ``emissions`` per position."""
        messages = emissions.take(self._order, axis=0)
        states = messages.copy()
        scales = self._forward(states, initial, transitions)
        messages /= scales
        step_offsets = self._edges
        pair_weights = np.zeros(transitions.shape)
        for prev_start, start, end in reversed(
            list(zip(step_offsets, step_offsets[1:], step_offsets[2:]))
        ):
            prev_rows = slice(prev_start, prev_start + end - start)
            next_messages = messages[start:end]
            pair_weights += states[prev_rows].T.dot(next_messages)
            backward = next_messages.dot(transitions.T)
            states[prev_rows] *= backward
            messages[prev_rows] *= backward
        posteriors = states.take(self._places, axis=0, out=messages, mode="clip")
        return Expectations(
            posteriors, pair_weights * transitions, self._log_totals(scales)
        )

    def _forward(
        self, weights: np.ndarray, initial: np.ndarray, transitions: np.ndarray
    ) -> np.ndarray:
        """Convert emission weights to forward probabilities in place, and return each row's scaling factor."""
        scales = np.empty((len(weights), 1), weights.dtype)
        ones = np.ones((len(initial), 1), weights.dtype)
        current = None
        for start, end in zip(self._edges, self._edges[1:]):
            prior = (
                initial if current is None else current[: end - start].dot(transitions)
            )
            current = weights[start:end]
            current *= prior
            current /= current.dot(ones, out=scales[start:end])
        return scales

    def _log_totals(self, scales: np.ndarray) -> np.ndarray:
        return sums(np.log(scales[:, 0], dtype=np.float64)[self._places], self._offsets)
