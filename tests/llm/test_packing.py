"""Tests that tokenization and packing emit every token exactly once, in nearly full sequences."""

from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from freshet.llm.packing import Piece, assemble_sequences, pack_best_fit, pack_documents
from freshet.llm.tokenizing import DocumentEncoder, vocabulary_path
from tests.llm.documents import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    generate_tokenizer_edge_cases,
)
from tests.support import assert_same_rows, create_df, collect_tuples


def make_pieces(lengths):
    return [
        Piece(n, 0, length, memoryview(bytes(4 * length)))
        for n, length in enumerate(lengths)
    ]


def get_piece_lengths(sequences):
    return [[piece.length for piece in sequence] for sequence in sequences]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_chunk_encoding_matches_tokenizers_library(name, monkeypatch):
    monkeypatch.setattr("freshet.llm.tokenizing._REMEMBERED_BYTES", 1000)
    texts = generate_tokenizer_edge_cases(1500)
    path = vocabulary_path(name)
    table = pa.table(
        {"doc_id": range(len(texts)), "text": pa.array(texts, pa.binary())}
    )
    actual = DocumentEncoder.from_file(path).encode(table.to_batches(400))
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [ids.tolist() for _, ids in actual] == [
        [*encoded.ids, 0] for encoded in expected
    ]


def test_assigns_piece_to_fullest_sequence_with_capacity():
    assert get_piece_lengths(pack_best_fit(make_pieces([5, 7, 3, 5]), 10, 2, 0)) == [
        [7, 3],
        [5, 5],
    ]


def test_closes_fullest_sequence_when_nothing_fits_and_fills_it_only_if_too_short():
    assert get_piece_lengths(pack_best_fit(make_pieces([6, 8, 7]), 10, 2, 2)) == [
        [8],
        [7],
        [6],
    ]
    assert get_piece_lengths(pack_best_fit(make_pieces([6, 8, 7]), 10, 2, 1)) == [
        [8, 2],
        [6],
        [5],
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 70)), st.integers(1, 4))
def test_buffered_tokens_are_bounded_by_open_sequence_capacity(lengths, max_open):
    consumed = emitted = 0

    def iter_tracked_pieces():
        nonlocal consumed
        for piece in make_pieces(lengths):
            assert consumed - emitted < 16 * max_open
            consumed += piece.length
            yield piece

    sequence_lengths = []
    for sequence in pack_best_fit(iter_tracked_pieces(), 16, max_open, 2):
        sequence_lengths.append(sum(piece.length for piece in sequence))
        emitted += sequence_lengths[-1]
    assert emitted == sum(lengths) and max(sequence_lengths, default=0) <= 16
    assert sum(length < 14 for length in sequence_lengths) <= max_open


def test_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(
    spark, encoder, plain_ids
):
    rows = EDGE_CASE_DOCUMENTS + [
        (n, generate_text(n, n * 7 % 500)) for n in range(200)
    ]
    pieces = pack_documents(
        create_documents_df(spark, rows), encoder, most_open=4
    ).collect()

    token_counts = Counter()
    sequences = defaultdict(list)
    for piece in pieces:
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        token_counts.update(
            (piece.doc_id, piece.doc_tokens, *pair)
            for pair in enumerate(ids, piece.start)
        )
        sequences[piece.sequence_id].append((piece.offset, len(ids)))
    tokenized = [(doc_id, plain_ids(text)) for doc_id, text in rows]
    assert token_counts == Counter(
        (n, len(ids), *pair) for n, ids in tokenized for pair in enumerate(ids)
    )

    sequence_lengths = []
    for offsets, lengths in (zip(*sorted(sequence)) for sequence in sequences.values()):
        assert list(offsets) == [0, *accumulate(lengths[:-1])]
        sequence_lengths.append(sum(lengths))
    assert max(sequence_lengths) == 1024 and sorted(sequence_lengths)[1] >= 1016


def test_pads_sequences_unless_length_is_a_power_of_two(spark):
    def serialize_ids(*ids):
        return np.array(ids, "<u4").tobytes()

    rows = [
        (1, 2, 1, serialize_ids(7)),
        (1, 0, 2, serialize_ids(5, 6)),
        (2, 0, 4, serialize_ids(1, 2, 3, 4)),
    ]
    pieces_df = create_df(
        spark, rows, "sequence_id long, offset long, length long, ids binary"
    )
    assert_same_rows(
        collect_tuples(assemble_sequences(pieces_df, capacity=8, pad_id=9)),
        [
            (1, 3, [0, 2], serialize_ids(5, 6, 7, *[9] * 5)),
            (2, 4, [0], serialize_ids(1, 2, 3, 4)),
        ],
    )
