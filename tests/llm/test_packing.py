"""Tests for sequence packing: lossless round trips, padding overhead and cost balancing."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import corpus
from tests.llm.corpus import create_documents_df, edge_case_rows
from tests.support import group_rows, read_rows, collect_rows
from wickflow.llm import queries
from wickflow.llm.packing import Packer, assemble_sequences, pack_documents
from wickflow.llm.tokens import Encoder, read_tokenizer

FRAGMENTS = [*"a1é.'|<😀星 \n\t\r\x1c\x85  　 ’", "  ", "'s", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer(queries.TOKENIZER)


@pytest.fixture(scope="module", params=[queries.TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = read_tokenizer(request.param)
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        max_size=4,
    )
)
def test_cached_encoder_matches_reference_tokenizer(encoders, texts):
    cached_encoder, tokenizer = encoders
    ids, offsets = cached_encoder(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 100), min_size=1, max_size=40), st.integers(1, 8))
def test_packer_places_each_token_exactly_once(lengths, min_cut):
    pieces = Packer(capacity=32, min_cut=min_cut).place(np.array(lengths)).tolist()
    tokens = [
        (document, start + i)
        for document, start, length, _, _ in pieces
        for i in range(length)
    ]
    positions = [
        (sequence, offset + i)
        for _, _, length, sequence, offset in pieces
        for i in range(length)
    ]
    token_counts = Counter(sequence for sequence, _ in positions)
    assert sorted(tokens) == [
        (document, i) for document, length in enumerate(lengths) for i in range(length)
    ]
    assert sorted(positions) == [
        (sequence, i)
        for sequence in range(len(token_counts))
        for i in range(token_counts[sequence])
    ]
    assert max(token_counts.values()) <= 32
    assert min_cut > 1 or len(token_counts) == -(-sum(lengths) // 32)


def test_packer_prefers_lowest_cost_sequence_over_least_full():
    pieces = (
        Packer(capacity=12, linear=1, quadratic=1)
        .place(np.array([2, 4, 7, 4]))
        .tolist()
    )
    assert pieces == [
        [2, 0, 7, 0, 0],
        [1, 0, 4, 1, 0],
        [3, 0, 4, 1, 4],
        [0, 0, 2, 1, 8],
    ]


def test_packer_balances_cost_better_than_sequential_packing():
    packer = Packer(linear=0)
    lengths = np.random.default_rng(0).lognormal(4, 0.8, 4000).astype(int).clip(1, 500)
    _, _, piece_lengths, sequence_ids, _ = packer.place(lengths).T
    sequential_costs = np.bincount(
        np.cumsum(lengths) // packer.capacity, packer.cost(lengths)
    )
    assert (
        np.bincount(sequence_ids, packer.cost(piece_lengths)).std()
        < 0.8 * sequential_costs.std()
    )


def test_packing_round_trips_edge_case_rows(spark, definition):
    docs = corpus.with_conflicting_columns(create_documents_df(spark, edge_case_rows()))
    tokenizer = Tokenizer.from_str(definition)
    pieces_df = pack_documents(
        docs, definition, Packer(capacity=100, pool_tokens=50), end_id=7
    ).cache()
    sequences = {
        row["sequence_id"]: row
        for row in collect_rows(assemble_sequences(pieces_df, capacity=100, pad_id=9))
    }
    unpacked_tokens = Counter()
    for piece in collect_rows(pieces_df):
        ids = np.frombuffer(sequences[piece["sequence_id"]]["ids"], "<u4")[
            piece["offset"] :
        ][: piece["length"]]
        unpacked_tokens.update(
            (piece["doc_id"], position, token)
            for position, token in enumerate(ids.tolist(), piece["start"])
        )
    pieces_df.unpersist()
    encoded = (
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in edge_case_rows()
    )
    assert unpacked_tokens == Counter(
        (doc_id, *token) for doc_id, ids in encoded for token in enumerate([*ids, 7])
    )
    for row in sequences.values():
        num_tokens = sum(row["lengths"])
        assert np.frombuffer(row["ids"], "<u4")[num_tokens:].tolist() == [9] * (
            0 if num_tokens.bit_count() == 1 else 100 - num_tokens
        )
    assert pack_documents(create_documents_df(spark, []), definition).isEmpty()


def test_query_packs_all_tokens_with_low_padding_overhead(
    spark, sample_dir, definition
):
    pieces = collect_rows(queries.packed_pieces(spark, sample_dir))
    tokenizer = Tokenizer.from_str(definition)
    by_document = group_rows(pieces, "doc_id", "start")
    by_sequence = group_rows(pieces, "sequence_id", "offset")
    for row in read_rows(sample_dir, "documents"):
        ids = np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 0], "<u4"
        )
        start = 0
        for piece in by_document[row["doc_id"],]:
            assert (piece["start"], piece["doc_tokens"]) == (start, len(ids))
            assert piece["ids_crc32"] == zlib.crc32(
                ids[start : start + piece["length"]]
            )
            start += piece["length"]
        assert start == len(ids)
    for sequence_pieces in by_sequence.values():
        end_offsets = np.cumsum([piece["length"] for piece in sequence_pieces]).tolist()
        assert [piece["offset"] for piece in sequence_pieces] == [
            0,
            *end_offsets[:-1],
        ] and end_offsets[-1] <= 1024
    assert sum(piece["length"] for piece in pieces) > 0.99 * 1024 * len(by_sequence)
