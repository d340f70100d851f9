"""SentencePiece encoding and decoding of whole corpora, without a shuffle.

Token ids match the ``sentencepiece`` library; see :mod:`freshet.llm.piece_transducers`.
"""

import re
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from freshet.llm.arrays import (
    Batches,
    build_binary_column,
    changes,
    flatten_binary,
    flatten_lists,
    lengths_to_offsets,
    segment_ids,
    chunk_by_size,
    concat_ranges,
    slice_batches,
)
from freshet.llm.corpus import as_bytes, doc_id
from freshet.llm.piece_transducers import SPACE, compile_model
from freshet.llm.tokenizing import ChunkCache, RaggedArray

_WEIGHT_CACHE_SIZE = 500_000
_DECODE_BATCH_SIZE = 1 << 19
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class PieceCodec:
    """Encoder and decoder for a SentencePiece model, compiled once and shipped to tasks."""

    def __init__(self, model_path: str):
        model_bytes = Path(model_path).read_bytes()
        self._normalise, self._lexicon, self._surfaces = compile_model(model_bytes)

    def encode(self, docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
        """Tokenize each row's full text, returning ``doc_id``, ``extra_cols`` and token ``ids``.

        Null or empty text yields an empty array. Duplicate rows and rows with a null id are kept.
        Without byte fallback, consecutive out-of-vocabulary characters map to one unknown token.
        """
        normalize = self._normalise
        lexicon = self._lexicon
        is_spanned = lexicon.spanned_byte_pairs()

        def encode_chunks(chunks: list[str]) -> RaggedArray:
            lexicon.forget_weights(_WEIGHT_CACHE_SIZE)
            paths = list(map(lexicon.shortest_path, chunks))
            ids = np.fromiter(chain.from_iterable(paths), np.int32)
            return ids, np.fromiter(map(len, paths), np.int64)

        def encode_partition(batches: Batches) -> Batches:
            cache = ChunkCache(encode_chunks)
            for batch in slice_batches(batches):
                texts = [
                    normalize(_decode_utf8(text)) for text in batch["text"].to_pylist()
                ]
                data, offsets = flatten_binary(pa.array(texts, pa.binary()))
                ids, id_offsets = cache.ids_of(
                    data, offsets, ~is_spanned[np.roll(data, 1), data]
                )
                ids, id_offsets = _collapse_runs(ids, id_offsets, lexicon.unknown_id)
                column = pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids)
                yield batch.drop_columns("text").append_column("ids", column)

        input_df = as_bytes(docs, *extra_cols)
        ids_field = StructField("ids", ArrayType(IntegerType()))
        return input_df.mapInArrow(
            encode_partition, StructType([*input_df.drop("text").schema, ids_field])
        )

    def decode(self, encoded: DataFrame, *extra_cols: Column | str) -> DataFrame:
        """Detokenize each row, returning ``doc_id``, ``extra_cols``, ``ids`` and ``text``.

        Null ``ids`` decode to an empty string. Control tokens, null elements and out-of-range ids
        are skipped, and each invalid UTF-8 byte is replaced with U+FFFD.
        """
        vocab_size = len(self._surfaces)
        removes_extra_spaces = self._normalise.tidies_spaces
        inner_pieces = [_surface_to_bytes(surface) for surface in self._surfaces]
        strip_space = self._normalise.adds_prefix or removes_extra_spaces
        leading_pieces = [
            _surface_to_bytes(surface, strip_space) for surface in self._surfaces
        ]
        piece_bytes, piece_offsets = flatten_binary(
            pa.array([*inner_pieces, b"", *leading_pieces, b""], pa.binary())
        )
        lengths = np.diff(piece_offsets)
        begins_text = (
            lengths[vocab_size + 1 :] > 0
            if removes_extra_spaces
            else lengths[: vocab_size + 1] > 0
        )

        def decode_ids(column: pa.ListArray) -> list[str]:
            ids, counts = flatten_lists(column)
            ids = ids.fill_null(vocab_size).to_numpy()
            ids = np.where((ids < 0) | (ids > vocab_size), vocab_size, ids)
            starts = lengths_to_offsets(counts)
            # Strip the normalizer's prefix space up to and including the first content piece.
            content_positions = np.flatnonzero(begins_text[ids])
            rows = segment_ids(counts)[content_positions]
            is_first, n_leading = changes(rows), counts.copy()
            n_leading[rows[is_first]] = (content_positions - starts[rows] + 1)[is_first]
            ids[concat_ranges(starts[:-1], n_leading)] += vocab_size + 1
            decoded_bytes = piece_bytes[concat_ranges(piece_offsets[ids], lengths[ids])]
            texts = build_binary_column(
                decoded_bytes, lengths_to_offsets(lengths[ids])[starts]
            )
            return [_decode_utf8(text) for text in texts.to_pylist()]

        def decode_partition(batches: Batches) -> Batches:
            for batch in batches:
                for chunk in chunk_by_size(
                    flatten_lists(batch["ids"])[1], _DECODE_BATCH_SIZE
                ):
                    texts = pa.array(decode_ids(batch["ids"][chunk]), pa.string())
                    yield batch[chunk].append_column("text", texts)

        ids = F.coalesce(F.col("ids").try_cast("array<int>"), F.array()).alias("ids")
        input_df = encoded.select(doc_id(), *extra_cols, ids)
        text_field = StructField("text", StringType())
        return input_df.mapInArrow(
            decode_partition, StructType([*input_df.schema, text_field])
        )


def _collapse_runs(ids: np.ndarray, offsets: np.ndarray, value: int) -> RaggedArray:
    """Collapse each run of ``value`` within a text to one id, returning the new ids and offsets."""
    positions = np.flatnonzero(ids == value)
    duplicate_positions = np.setdiff1d(positions[1:][np.diff(positions) == 1], offsets)
    return np.delete(ids, duplicate_positions), offsets - np.searchsorted(
        duplicate_positions, offsets
    )


def _surface_to_bytes(surface: str | bytes, strip_space: bool = False) -> bytes:
    if isinstance(surface, bytes):
        return surface
    return (
        (surface.removeprefix(SPACE) if strip_space else surface)
        .replace(SPACE, " ")
        .encode()
    )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))
