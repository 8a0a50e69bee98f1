"""Pack tokenized documents into fixed-length training sequences with balanced compute cost.

With document-level attention masking, a sequence holding one long document costs more than one holding
many short ones, and a training step waits for its most expensive sequence. Documents are therefore
sorted by descending length and greedily assigned to the lowest-cost sequence with enough free space.

Each task packs its own partition in size-bounded pools, so no shuffle is needed.
"""

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickflow.llm.columns import (
    CHUNK_BYTES,
    iter_text_chunks,
    set_default_arrow_batch_size,
)
from wickflow.llm.ragged import lengths_to_offsets, split_by_size, concat_ranges
from wickflow.llm.tokens import Encoder

_PIECE_SCHEMA = "start long, length long, doc_tokens long, sequence_id long, offset long, cost double, ids binary"
_ID_BYTES = 4
_TOKENS_PER_BATCH = 2**17
_SEQUENCE_BITS = 33


@dataclass(frozen=True)
class Packer:
    """Sequence packer that models the cost of an ``n``-token piece as ``linear * n + quadratic * n * n``.

    ``capacity`` is the sequence length in tokens. The default weights suit a transformer of width 1,024,
    whose layers take ``24 * width**2`` operations per token and ``4 * width`` per token pair. Documents
    are not split to fill gaps smaller than ``min_cut`` tokens. A pool is packed once it reaches ``pool_tokens``.
    """

    capacity: int = 1024
    linear: float = 1.0
    quadratic: float = 1 / 6144
    min_cut: int = 8
    pool_tokens: int = 2**21

    def cost(self, length: int | np.ndarray) -> float | np.ndarray:
        """Return the estimated compute cost of a piece with ``length`` tokens."""
        return self.linear * length + self.quadratic * length * length

    def place(self, lengths: np.ndarray) -> np.ndarray:
        """Return ``(document, start, length, sequence, offset)`` rows that cover each token exactly once.

        Long documents fill dedicated sequences first; the remainders are balanced across shared sequences.
        """
        full_counts = lengths // self.capacity
        full = np.zeros((full_counts.sum(), 5), np.int64)
        full[:, 0], full[:, 1] = (
            np.repeat(np.arange(len(lengths)), full_counts),
            concat_ranges(0, full_counts) * self.capacity,
        )
        full[:, 2], full[:, 3] = self.capacity, np.arange(len(full))
        shared = np.array(
            list(self._balance(lengths % self.capacity)), np.int64
        ).reshape(-1, 5)
        shared[:, 1] += full_counts[shared[:, 0]] * self.capacity
        shared[:, 3] += len(full)
        return np.concatenate([full, shared[np.lexsort((shared[:, 4], shared[:, 3]))]])

    def _balance(self, lengths: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Balance documents over the minimum number of sequences, then split any overflow across gaps or new sequences."""
        free_space = [self.capacity] * -(-int(lengths.sum()) // self.capacity)
        candidates = [(0.0, seq_idx) for seq_idx in range(len(free_space))]
        deferred = []
        overflow = []
        longest_first = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
        for doc_idx, length in zip(
            longest_first.tolist(), lengths[longest_first].tolist()
        ):
            while deferred and -deferred[0][0] >= length:
                heapq.heappush(candidates, heapq.heappop(deferred)[1:])
            while candidates and free_space[candidates[0][1]] < length:
                cost, seq_idx = heapq.heappop(candidates)
                heapq.heappush(deferred, (-free_space[seq_idx], cost, seq_idx))
            if not candidates:
                overflow.append((doc_idx, length))
                continue
            cost, seq_idx = candidates[0]
            heapq.heapreplace(candidates, (cost + self.cost(length), seq_idx))
            yield doc_idx, 0, length, seq_idx, self.capacity - free_space[seq_idx]
            free_space[seq_idx] -= length

        gaps = sorted(
            (-gap_size, seq_idx) for seq_idx, gap_size in enumerate(free_space)
        )
        sequence_count = len(free_space)
        for doc_idx, length in overflow:
            start = 0
            while start < length:
                if -gaps[0][0] < min(max(1, self.min_cut), length - start):
                    heapq.heappush(gaps, (-self.capacity, sequence_count))
                    sequence_count += 1
                gap_size, seq_idx = -gaps[0][0], gaps[0][1]
                piece_length = min(gap_size, length - start)
                heapq.heapreplace(gaps, (piece_length - gap_size, seq_idx))
                yield doc_idx, start, piece_length, seq_idx, self.capacity - gap_size
                start += piece_length


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    packer: Packer = Packer(),
    end_id: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each text with the JSON-serialized ``tokenizer``, append ``end_id``, and pack the token ids.

    Returns one row per piece: the document id, the piece's ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` in that sequence, its ``cost``, and its token
    ``ids`` as little-endian unsigned 32-bit integers. Sequence ids are unique but not consecutive.

    A null or empty text produces only ``end_id``. Duplicate rows and rows with a null id are all packed.
    Sequence assignment depends on the contents of each partition but not on row order, so task
    retries are deterministic.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    input_df = docs.select(
        F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text")
    )
    schema = StructType(
        [
            *StructType().add("id", input_df.schema["id"].dataType),
            *StructType.fromDDL(_PIECE_SCHEMA),
        ]
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_seq_id = 0
        for doc_ids, token_ids, doc_lengths in _iter_token_pools(
            batches, tokenizer, end_id, packer.pool_tokens
        ):
            doc_idx, start, length, seq_idx, offset = packer.place(doc_lengths).T
            pool_offsets = lengths_to_offsets(doc_lengths)[doc_idx] + start
            metadata = [
                start,
                length,
                doc_lengths[doc_idx],
                base_seq_id + seq_idx,
                offset,
                packer.cost(length),
            ]
            for chunk in split_by_size(length, _TOKENS_PER_BATCH):
                pieces = [
                    token_ids[pos : pos + count].tobytes()
                    for pos, count in zip(pool_offsets[chunk], length[chunk])
                ]
                columns = [
                    doc_ids.take(doc_idx[chunk]),
                    *(column[chunk] for column in metadata),
                    pa.array(pieces),
                ]
                yield pa.record_batch(columns, schema.names)
            base_seq_id += seq_idx.max() + 1

    pieces_df = input_df.sortWithinPartitions("id", "text").mapInArrow(
        pack_partition, schema
    )
    partition_prefix = F.shiftleft(F.spark_partition_id().cast("long"), _SEQUENCE_BITS)
    return pieces_df.withColumn(
        "sequence_id", partition_prefix + F.col("sequence_id")
    ).withColumnRenamed("id", doc_id)


def assemble_sequences(
    pieces_df: DataFrame, capacity: int = Packer.capacity, pad_id: int = 0
) -> DataFrame:
    """Aggregate :func:`pack_documents` output into one row per sequence: ``ids``, piece ``lengths`` and total ``cost``.

    Token ids are padded to ``capacity`` unless the token count is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    token_count = F.sum("length")
    padded_length = F.when(F.bit_count(token_count) == 1, token_count).otherwise(
        capacity
    )
    token_ids = F.aggregate(
        sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        token_ids,
        (_ID_BYTES * padded_length).cast("int"),
        F.lit(pad_id.to_bytes(_ID_BYTES, "little")),
    )
    return pieces_df.groupBy("sequence_id").agg(
        padded_ids.alias("ids"),
        sorted_pieces["length"].alias("lengths"),
        F.sum("cost").alias("cost"),
    )


def _iter_token_pools(
    batches: Iterable[pa.RecordBatch], tokenizer: str, end_id: int, pool_tokens: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, concatenated token ids and per-document token counts for each pool."""
    encoder = None
    doc_ids = []
    token_buffer = bytearray()
    lengths = []
    for batch in batches:
        encoder = encoder or Encoder(tokenizer)
        row_offset = 0
        for texts in iter_text_chunks(batch["text"], min(CHUNK_BYTES, 2 * pool_tokens)):
            token_ids, offsets = encoder(texts)
            # Copy the ids with take(); a slice would keep the batch's texts in memory.
            doc_ids.append(batch["id"].take(row_offset + np.arange(len(texts))))
            token_buffer += np.insert(token_ids, offsets[1:], end_id).data
            lengths.append(np.diff(offsets) + 1)
            row_offset += len(texts)
            if len(token_buffer) >= _ID_BYTES * pool_tokens:
                yield pa.concat_arrays(doc_ids), np.frombuffer(
                    token_buffer, "<u4"
                ), np.concatenate(lengths)
                doc_ids = []
                token_buffer = bytearray()
                lengths = []
    if doc_ids:
        yield pa.concat_arrays(doc_ids), np.frombuffer(
            token_buffer, "<u4"
        ), np.concatenate(lengths)
