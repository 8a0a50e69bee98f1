"""Token ids of whole texts, with each distinct word sent to the tokenizer only once."""

import codecs
import json
import os
import re
import string
from array import array
from collections.abc import Iterable
from itertools import count
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wickflow.llm.ragged import lengths_to_offsets, concat_ranges
from wickflow.llm.words import (
    TextBuffer,
    hash_ranges,
    byte_membership_mask,
    to_text_buffer,
)

_WORD_CACHE_SIZE = 750_000

_VISIBLE_ASCII = bytes(range(0x21, 0x7F))
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
# In UTF-8, every white-space character beyond ASCII has one of these as its last byte but one.
_UNICODE_SPACE_PREFIX_BYTES = bytes([0x80, 0x81, 0x9A, 0xC2])
# A word of Latin or Cyrillic letters, which a byte-level tokenizer does not split before merging.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+")


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The JSON of a ``tokenizers`` file in ``folder``, by default ``$TOKENIZER_DIR``. It travels with the tasks."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text(
        encoding="utf-8"
    )


class Encoder:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    A plain byte-level tokenizer never merges across the end of a word, so texts are cut there and the
    words are looked up in a bounded cache. Other tokenizers get whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # The model's own cache is of no use here, and a worker would keep it after every task.
        if resize_cache := getattr(self._tokenizer.model, "_resize_cache", None):
            resize_cache(0)
        splitter = self._tokenizer.pre_tokenizer
        settings = json.loads(splitter.__getstate__()) if splitter else {}
        added = self._tokenizer.get_added_tokens_decoder().values()
        reserved = set("".join(token.content for token in added))
        self._by_words = (
            settings.items()
            >= {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "use_regex": True,
            }.items()
            and self._tokenizer.normalizer is None
            and not any(token.rstrip or token.single_word for token in added)
            and not any(_PLAIN_WORD.fullmatch(token.content) for token in added)
            and reserved.isdisjoint(" \n")
        )
        self._punctuation = "".join(set(string.punctuation) - reserved).encode()
        # The vocabulary spells a byte as itself if that is visible, and else as the next character from 256 on.
        alphabet = set(ByteLevel.alphabet())
        spare = map(chr, count(256))
        self._spelling = "".join(
            chr(code) if chr(code) in alphabet else next(spare) for code in range(256)
        )
        self._forget()

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and the offsets of each text's ids."""
        if len(self._known) > _WORD_CACHE_SIZE or len(self._ids) > 8 * _WORD_CACHE_SIZE:
            self._forget()
        texts = to_text_buffer(column)
        edges = self._edges(texts)
        codes, hashes = pd.factorize(hash_ranges(texts.data, edges[:-1], edges[1:]))
        slots = self._known.get_indexer(hashes)
        missing = np.flatnonzero(slots < 0)
        example = np.empty(len(hashes), np.int64)
        example[codes] = np.arange(len(codes))
        starts = edges[example[missing]].tolist()
        ends = edges[example[missing] + 1].tolist()
        slots[missing] = len(self._known) + np.arange(len(missing))
        self._learn(
            hashes[missing], (texts.data[start:end] for start, end in zip(starts, ends))
        )
        firsts = self._offsets[slots]
        counts = (self._offsets[slots + 1] - firsts)[codes]
        return (
            self._ids[concat_ranges(firsts[codes], counts)],
            lengths_to_offsets(counts)[np.searchsorted(edges, texts.offsets)],
        )

    def _edges(self, texts: TextBuffer) -> np.ndarray:
        """The places at which cutting changes no id: after a word, and after a single line feed."""
        data = texts.data
        cut = np.zeros(len(texts.data) + 1, np.bool_)
        if self._by_words:
            visible = byte_membership_mask(data, _VISIBLE_ASCII)
            solid = visible.copy()
            solid[1:] |= (
                np.frombuffer(data, np.uint8)[1:] > 0x7F
            ) & ~byte_membership_mask(data, _UNICODE_SPACE_PREFIX_BYTES)[:-1]
            cut[1:-1] = solid[:-1] & byte_membership_mask(data, b" \n")[1:]
            cut[1:-1] |= cut[:-2] & byte_membership_mask(data, b"\n")[:-1] & visible[1:]
            cut[1:-1] |= (
                byte_membership_mask(data, _ALPHANUMERIC)[:-1]
                & byte_membership_mask(data, self._punctuation)[1:]
            )
        cut[texts.offsets] = True
        return np.flatnonzero(cut)

    def _learn(self, hashes: np.ndarray, words: Iterable[bytes]) -> None:
        """Cache new words. Plain ones go straight to the tokenizer's merges, which takes a third of the time."""
        ids = array("I")
        ends = array("q")
        merge = self._tokenizer.model.tokenize
        for word in words:
            text = word.decode(errors="replace")
            if self._by_words and _PLAIN_WORD.fullmatch(text):
                ids.extend(
                    [
                        token.id
                        for token in merge(
                            codecs.charmap_decode(word, "strict", self._spelling)[0]
                        )
                    ]
                )
            else:
                ids.extend(self._tokenizer.encode(text, add_special_tokens=False).ids)
            ends.append(len(ids))
        self._known = self._known.append(pd.Index(hashes))
        self._offsets = np.concatenate(
            [self._offsets, len(self._ids) + np.asarray(ends)]
        )
        self._ids = np.concatenate([self._ids, np.asarray(ids, "<u4")])

    def _forget(self) -> None:
        self._known = pd.Index([], dtype=np.int64)
        self._offsets, self._ids = np.zeros(1, np.int64), np.zeros(0, "<u4")
