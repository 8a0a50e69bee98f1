"""Language identification with a byte-level bidirectional GRU.

See Cho et al. (2014) for the GRU, and Kocmi and Bojar, "LanideNN" (2017), for per-position
labelling. Text-level probabilities are the mean of the per-byte probabilities.

Texts are split into fixed-size windows that overlap by a context margin, so about a thousand windows
can be batched regardless of text length. Gates and candidate states use the softsign activation
``x / (1 + |x|)``, which is four times as fast as ``tanh``.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickflow.llm.columns import annotate
from wickflow.llm.ragged import lengths_to_offsets, concat_ranges, sums, to_lists
from wickflow.llm.training import Adam, SampleLimits, sample_labelled_texts
from wickflow.llm.words import TextBuffer, to_text_buffer

UNDETERMINED = "und"

_PADDING = 256
_WINDOW, _MARGIN, _WINDOWS_AT_ONCE = 240, 8, 1024
_TRAINING_BYTES, _TRAINING_BATCH = 40, 128


def _softsign(values: np.ndarray) -> np.ndarray:
    """Apply ``x / (1 + |x|)`` in place."""
    divisor = np.abs(values)
    divisor += 1
    values /= divisor
    return values


def _stack_bidirectional(steps: np.ndarray) -> np.ndarray:
    """Stack a sequence and its reverse along a new direction axis (axis 1)."""
    return np.stack([steps, steps[::-1]], axis=1)


@dataclass(frozen=True)
class ByteNetwork:
    """Bidirectional GRU weights. Activations have shape (step, direction, unit, sequence)."""

    inputs: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls,
        units: int,
        num_classes: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ) -> "ByteNetwork":
        """Create a randomly initialised network. Weight rows are ordered: update gates, reset gates, candidates."""
        inputs = rng.normal(0, 0.3, (2, 3 * units, _PADDING + 1))
        inputs[:, :units] -= 1
        # Force the update gate to zero on padding so the hidden state passes through unchanged.
        inputs[:, :units, _PADDING] = -1e20
        recurrent, readout = (
            rng.normal(0, 0.3, (2, num_rows, units))
            for num_rows in (3 * units, num_classes)
        )
        return cls(
            *(
                weights.astype(dtype)
                for weights in (inputs, recurrent, readout, np.zeros((num_classes, 1)))
            )
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        """All trainable weights, in the same order as :meth:`gradients`."""
        return [self.inputs, self.recurrent, self.readout, self.bias]

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (step, class, sequence) for symbols of shape (step, sequence)."""
        return self._read_out(self._states(symbols)[1:])

    def gradients(self, symbols: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean cross-entropy over non-padding positions by backpropagation through time."""
        units, cache = self.recurrent.shape[2], []
        states = self._states(symbols, cache)
        d_logits = self._read_out(states[1:])
        d_logits -= targets[:, None] == np.arange(len(self.bias))[:, None]
        valid_mask = symbols != _PADDING
        d_logits *= valid_mask[:, None] / valid_mask.sum()
        d_logits = _stack_bidirectional(d_logits)
        d_outputs = self.readout.swapaxes(1, 2) @ d_logits

        d_input_proj = np.empty(
            (len(symbols), 2, 3 * units, symbols.shape[1]), states.dtype
        )
        d_hidden_proj = np.empty_like(d_input_proj)
        d_next_state = 0
        for step in reversed(range(len(symbols))):
            gates, candidate, hidden_candidate = cache[step]
            update = gates[:, :units]
            reset = gates[:, units:]
            d_preactivation = d_input_proj[step]
            d_state = d_outputs[step] + d_next_state
            d_candidate = d_state * update * (1 - np.abs(candidate)) ** 2
            d_update = d_state * (candidate - states[step])
            d_reset = d_candidate * hidden_candidate
            np.concatenate(
                [d_update, d_reset, d_candidate], axis=1, out=d_preactivation
            )
            d_preactivation[:, : 2 * units] *= 0.5 * (1 - np.abs(2 * gates - 1)) ** 2
            d_hidden_proj[step] = d_preactivation
            d_hidden_proj[step, :, 2 * units :] *= reset
            d_next_state = (
                d_state * (1 - update)
                + self.recurrent.swapaxes(1, 2) @ d_hidden_proj[step]
            )

        row_offsets = np.arange(6 * units).reshape(2, -1, 1) * (_PADDING + 1)
        d_inputs = np.bincount(
            (row_offsets + _stack_bidirectional(symbols)[:, :, None]).ravel(),
            d_input_proj.ravel(),
            self.inputs.size,
        )
        d_recurrent = (d_hidden_proj @ states[:-1].swapaxes(2, 3)).sum(axis=0)
        d_readout = (d_logits @ states[1:].swapaxes(2, 3)).sum(axis=0)
        return [
            d_inputs.reshape(self.inputs.shape),
            d_recurrent,
            d_readout,
            d_logits[:, 0].sum(axis=(0, 2))[:, None],
        ]

    def _states(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return the initial and per-step hidden states. ``cache`` collects activations for backpropagation."""
        units = self.recurrent.shape[2]
        states = np.zeros(
            (len(symbols) + 1, 2, units, symbols.shape[1]), self.inputs.dtype
        )
        for step, step_symbols in enumerate(_stack_bidirectional(symbols)):
            input_proj = np.empty((2, 3 * units, symbols.shape[1]), self.inputs.dtype)
            for direction in range(2):
                self.inputs[direction].take(
                    step_symbols[direction],
                    axis=1,
                    out=input_proj[direction],
                    mode="clip",
                )
            hidden_proj = self.recurrent @ states[step]
            gates = input_proj[:, : 2 * units]
            candidate = input_proj[:, 2 * units :]
            hidden_candidate = hidden_proj[:, 2 * units :]
            gates += hidden_proj[:, : 2 * units]
            _softsign(gates)
            gates += 1
            gates *= 0.5
            candidate += gates[:, units:] * hidden_candidate
            delta = _softsign(candidate) - states[step]
            delta *= gates[:, :units]
            np.add(states[step], delta, out=states[step + 1])
            if cache is not None:
                cache.append((gates, candidate, hidden_candidate))
        return states

    def _read_out(self, states: np.ndarray) -> np.ndarray:
        scores = self.readout[0] @ states[:, 0]
        scores += self.readout[1] @ states[::-1, 1]
        scores += self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label for each of its classes."""

    languages: tuple[str, ...]
    network: ByteNetwork

    def predict(
        self, docs: DataFrame, text: str = "text", by_byte: bool = False
    ) -> DataFrame:
        """Add ``lang_pred`` and its probability ``score``, plus per-byte labels in ``byte_langs`` if ``by_byte`` is set.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no
        languages. Ties go to the language that sorts first. Identical texts get identical results.
        """
        language_names = pa.array(self.languages or [UNDETERMINED])

        def predict_chunk(chunk: pa.Array) -> list:
            texts = to_text_buffer(chunk)
            mean_probs, byte_labels = self._label(texts, by_byte)
            columns = [
                language_names.take(mean_probs.argmax(axis=1)),
                mean_probs.max(axis=1).clip(0, 1),
            ]
            return (
                [*columns, to_lists(language_names.take(byte_labels), texts.offsets)]
                if by_byte
                else columns
            )

        output_schema = "lang_pred string, score double" + (
            ", byte_langs array<string>" if by_byte else ""
        )
        is_classifiable = F.col(text).rlike(r"\p{L}") & F.lit(bool(self.languages))
        return annotate(
            docs, text, output_schema, predict_chunk, chunk_bytes=4 * 2**20
        ).withColumns(
            {
                "lang_pred": F.when(is_classifiable, F.col("lang_pred")).otherwise(
                    UNDETERMINED
                ),
                "score": F.when(is_classifiable, F.round("score", 5)).otherwise(0.0),
            }
        )

    def _label(self, texts: TextBuffer, by_byte: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's mean class probabilities and, if ``by_byte`` is set, each byte's predicted class."""
        lengths = np.diff(texts.offsets)
        window_counts = -(-lengths // _WINDOW)
        text_starts = np.repeat(texts.offsets[:-1], window_counts)
        text_ends = np.repeat(texts.offsets[1:], window_counts)
        starts = text_starts + _WINDOW * concat_ranges(0, window_counts) - _MARGIN
        prob_sums = np.zeros((len(starts), len(self.network.bias)))
        byte_labels = [np.zeros(0, np.int64)]
        for batch_start in range(0, len(starts), _WINDOWS_AT_ONCE):
            batch = slice(batch_start, batch_start + _WINDOWS_AT_ONCE)
            symbols = _windows(
                texts.data,
                starts[batch],
                _WINDOW + 2 * _MARGIN,
                text_starts[batch],
                text_ends[batch],
            )
            probabilities = self.network.probabilities(symbols)[_MARGIN:-_MARGIN]
            valid_mask = symbols[_MARGIN:-_MARGIN] != _PADDING
            probabilities *= valid_mask[:, None].astype(probabilities.dtype)
            prob_sums[batch] = probabilities.sum(axis=0).T
            if by_byte:
                byte_labels.append(probabilities.argmax(axis=1).T[valid_mask.T])
        return sums(prob_sums, lengths_to_offsets(window_counts)) / np.maximum(
            lengths, 1
        )[:, None], np.concatenate(byte_labels)


def train(
    docs: DataFrame,
    label: str = "lang",
    limits: SampleLimits = SampleLimits(
        rows=4000, total_bytes=8 * 2**20, balanced=True
    ),
    units: int = 8,
    steps: int = 400,
    doc_id: str = "doc_id",
    text: str = "text",
) -> LanguageModel:
    """Train a GRU with ``units`` hidden units per direction on a sample of labelled documents capped by ``limits``."""
    labelled_df = docs.select(F.xxhash64(doc_id, label), text, label).toDF(
        "id", "text", "label"
    )
    sample_texts, sample_labels = sample_labelled_texts(
        labelled_df, labelled_df, "label", limits, "id", "text"
    )
    languages, class_ids = np.unique(
        sample_labels.cast(pa.string()).to_pylist(), return_inverse=True
    )
    rng = np.random.default_rng(0)
    texts = to_text_buffer(sample_texts)
    network = ByteNetwork.random(units, max(1, len(languages)), rng)
    optimiser = Adam(network.parameters, rate=0.05, steps=steps)
    for _ in range(steps if len(languages) > 1 else 0):
        optimiser.step(network.gradients(*_training_batch(texts, class_ids, rng)))
    return LanguageModel(tuple(languages.tolist()), network)


def _training_batch(
    texts: TextBuffer, class_ids: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample short random spans from the texts, with a target class for each position.

    About one span in four is spliced with the end of another, so the network learns to detect language switches.
    """
    text_indices = rng.integers(len(class_ids), size=_TRAINING_BATCH)
    text_starts = texts.offsets[text_indices]
    text_ends = texts.offsets[text_indices + 1]
    lengths = rng.integers(4, 2 * _TRAINING_BYTES, size=_TRAINING_BATCH).clip(
        max=_TRAINING_BYTES
    )
    starts = rng.integers(
        text_starts, np.maximum(text_ends - lengths, text_starts), endpoint=True
    )
    symbols = _windows(
        texts.data,
        starts,
        _TRAINING_BYTES,
        starts,
        np.minimum(starts + lengths, text_ends),
    )
    splice_mask = np.arange(_TRAINING_BYTES)[:, None] >= rng.integers(
        4 * _TRAINING_BYTES, size=_TRAINING_BATCH
    )
    return tuple(
        np.where(splice_mask, np.roll(values, 1, axis=-1), values)
        for values in (symbols, class_ids[text_indices])
    )


def _windows(
    data: bytes,
    starts: np.ndarray,
    width: int,
    lower_bounds: np.ndarray,
    upper_bounds: np.ndarray,
) -> np.ndarray:
    """Extract ``width`` bytes from each start as a (step, window) array, padding out-of-bounds positions."""
    positions = starts + np.arange(width)[:, None]
    symbols = np.frombuffer(data, np.uint8).take(positions, mode="clip").astype(np.intp)
    symbols[(positions < lower_bounds) | (positions >= upper_bounds)] = _PADDING
    return symbols
