"""Vectorised word splitting and hashing for batches of texts, without allocating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wickflow.llm.ragged import lengths_to_offsets, concat_ranges

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB


class TextBuffer(NamedTuple):
    """The concatenated UTF-8 bytes of a batch of texts."""

    data: bytes
    offsets: np.ndarray


class WordSpans(NamedTuple):
    """The byte range and hash of each word. ``offsets`` delimits each text's words."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def to_text_buffer(column: pa.Array) -> TextBuffer:
    """Convert a string column to a ``TextBuffer``, treating nulls as empty strings."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return TextBuffer(
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b"",
        offsets - offsets[0],
    )


def byte_membership_mask(data: bytes, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that are in ``members``."""
    return np.frombuffer(
        data.translate(bytes(code in members for code in range(256))), np.bool_
    )


def mix_hash(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Mix 64-bit integers with SplitMix64. The mapping is bijective for a given salt."""
    mixed = values.view(np.uint64) + (
        np.atleast_1d(salt).astype(np.uint64) + 1
    ) * np.uint64(_STEP)
    for shift, factor in ((30, _FIRST_FACTOR), (27, _SECOND_FACTOR)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)


def hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte range, reading in eight-byte blocks."""
    blocks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    masks = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)

    def read_blocks(positions: np.ndarray, limits: np.ndarray) -> np.ndarray:
        return blocks[positions] & masks[np.minimum(limits - positions, 8)]

    lengths = ends - starts
    hashes = mix_hash(read_blocks(starts, ends), lengths)
    long_ranges = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_ranges] - 1) // 8
    block_indices = concat_ranges(1, tail_counts)
    tail_hashes = mix_hash(
        read_blocks(
            np.repeat(starts[long_ranges], tail_counts) + 8 * block_indices,
            np.repeat(ends[long_ranges], tail_counts),
        ),
        -block_indices,
    )
    hashes[long_ranges] = mix_hash(
        hashes[long_ranges]
        + np.add.reduceat(tail_hashes, lengths_to_offsets(tail_counts)[:-1])
    )
    return hashes


def split_words(texts: TextBuffer, separators: bytes = WHITESPACE) -> WordSpans:
    """Split texts into words on the ASCII ``separators``. Hashes are case-insensitive for ASCII letters."""
    in_word = ~byte_membership_mask(texts.data, separators)
    continues_word = np.zeros(len(in_word) + 1, np.bool_)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return WordSpans(
        starts,
        ends,
        hash_ranges(texts.data.lower(), starts, ends),
        np.searchsorted(starts, texts.offsets),
    )
