"""Tests for token file round trips, partial reads and corruption handling."""

import io
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from freshet.llm.seekable_frames import CorruptTokenFile, FrameReader, FrameWriter
from freshet.llm.token_files import read_token_files, write_token_files
from tests.llm.documents import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text
from tests.support import assert_same_rows, collect_tuples

TOKENS_BY_DOC_ID = {None: [1], 4: list(range(65_000, 65_300)), 9: [7, 70_000, 0]}


@pytest.fixture
def content():
    writer = FrameWriter(stream := io.BytesIO(), id_bytes=4, level=3)
    for doc_id, ids in TOKENS_BY_DOC_ID.items():
        writer.add(doc_id, np.array(ids))
    writer.finish()
    return stream.getvalue()


def read(content, frame_indices):
    batches = FrameReader(pa.BufferReader(content)).read(frame_indices)
    return [ids.tolist() for _, documents in batches for ids in documents]


def test_file_is_valid_zstandard_with_trailing_seek_table(content):
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u4").tolist() == sum(
        TOKENS_BY_DOC_ID.values(), []
    )
    assert content[-9:] == bytes.fromhex("04000000 80 b1ea928f")
    assert FrameReader(pa.BufferReader(content)).doc_ids.to_pylist() == list(
        TOKENS_BY_DOC_ID
    )


def test_corruption_fails_only_reads_of_the_affected_frame(content):
    # Deliberately corrupt the file by changing one token ID in the last document.
    corrupted = content.replace(
        (70_000).to_bytes(4, "little"), (70_001).to_bytes(4, "little")
    )
    assert read(corrupted, [0, 1]) == [TOKENS_BY_DOC_ID[None], TOKENS_BY_DOC_ID[4]]
    with pytest.raises(CorruptTokenFile, match="document 9"):
        read(corrupted, [2])
    for truncated in (content[:-3], content[:4]):
        with pytest.raises(CorruptTokenFile):
            read(truncated, [])


def test_corpus_round_trips_in_order_and_supports_partial_reads(
    spark, tmp_path, encoder, plain_ids
):
    rows = EDGE_CASE_DOCUMENTS + [
        (n * 37 % 101, generate_text(n, n)) for n in range(101)
    ]
    output_dir = str(tmp_path)
    write_token_files(
        create_documents_df(spark, rows), encoder, output_dir, file_tokens=4000
    )
    (tmp_path / "tokens-000000-0000-lost.zst").write_bytes(
        b"as left by a lost executor"
    )

    stored_rows = sorted(
        collect_tuples(read_token_files(spark, output_dir)), key=lambda row: row[1]
    )
    doc_ids, offsets, sizes, buffers = map(list, zip(*stored_rows))
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert offsets == [0, *accumulate(sizes[:-1])]
    actual = zip(doc_ids, [np.frombuffer(ids, "<u4").tolist() for ids in buffers])
    assert_same_rows(actual, [(doc_id, plain_ids(text)) for doc_id, text in rows])

    requested_ids = {-7, 50, 905, 12345}
    subset_df = read_token_files(spark, output_dir, requested_ids)
    assert_same_rows(subset_df, [row for row in stored_rows if row[0] in requested_ids])
    assert read_token_files(spark, output_dir, [50]).rdd.getNumPartitions() == 1
    assert read_token_files(spark, output_dir, []).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(create_documents_df(spark, []), encoder, output_dir)
