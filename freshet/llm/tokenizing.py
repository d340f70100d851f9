"""Executor-side tokenization, with a cache so that each distinct word is encoded only once."""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from freshet.llm.arrays import (
    Batches,
    build_binary_column,
    flatten_binary,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)

END_ID = 0
_REMEMBERED_BYTES = 8 << 20
_CHUNKS_PER_CALL = 256

RaggedArray = tuple[np.ndarray, np.ndarray]


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class ChunkCache:
    """Encodes texts chunk by chunk and caches the token ids. No token may span two chunks.

    ``encode`` is called on cache misses and returns the concatenated token ids and the token count
    per chunk. The cache is cleared once it exceeds a fixed size.
    """

    def __init__(self, encode: Callable[[list[str]], RaggedArray]):
        self._encode = encode
        self._forget()

    def ids_of(
        self, data: np.ndarray, offsets: np.ndarray, is_boundary: np.ndarray
    ) -> RaggedArray:
        """Return token ids and per-text offsets for ``data``. ``is_boundary`` marks chunk starts."""
        if self._chunks.nbytes > _REMEMBERED_BYTES:
            self._forget()
        is_boundary = np.append(is_boundary, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        num_cached = len(self._chunks)
        dict_array = pa.concat_arrays(
            [self._chunks, build_binary_column(data, boundaries)]
        ).dictionary_encode()
        self._chunks, chunk_indices = (
            dict_array.dictionary,
            dict_array.indices.to_numpy()[num_cached:],
        )

        if new_chunks := [
            chunk.decode(errors="replace")
            for chunk in self._chunks[num_cached:].to_pylist()
        ]:
            ids, counts = self._encode(new_chunks)
            self._ids = np.concatenate([self._ids, ids])
            self._offsets = np.append(
                self._offsets, self._offsets[-1] + np.cumsum(counts)
            )
        starts = self._offsets[chunk_indices]
        counts = self._offsets[chunk_indices + 1] - starts
        return (
            self._ids[concat_ranges(starts, counts)],
            lengths_to_offsets(counts)[np.searchsorted(boundaries, offsets)],
        )

    def _forget(self) -> None:
        self._chunks = pa.array([], pa.binary())
        self._ids, self._offsets = np.empty(0, np.int32), np.zeros(1, np.int64)


@dataclass(frozen=True)
class DocumentEncoder:
    """Encodes documents with a ``tokenizers`` tokenizer and appends an end-of-document token.

    The tokenizer's JSON definition is stored inline, so executors need no copy of the file. No
    other special tokens are added, and nothing is truncated or padded.
    """

    definition: str
    end_id: int = END_ID

    @classmethod
    def from_file(cls, path: str, end_id: int = END_ID) -> "DocumentEncoder":
        """Create an encoder from a tokenizer's JSON file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def largest_id(self) -> int:
        """Return the largest token id that an encoded document can contain."""
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )

    def encode(self, batches: Batches) -> Iterator[tuple[int | None, np.ndarray]]:
        """Yield the ``doc_id`` and token ids of each row. The ``text`` column must be binary."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        cache = ChunkCache(lambda chunks: _encode_chunks(tokenizer, chunks))
        for batch in slice_batches(batches):
            data, offsets = flatten_binary(batch["text"])
            can_split = np.repeat(
                _is_splittable(tokenizer, batch["text"]), np.diff(offsets)
            )
            ids, id_offsets = cache.ids_of(
                data, offsets, can_split & _word_starts(data)
            )
            terminated_ids = np.insert(ids, id_offsets[1:], self.end_id)
            starts = (id_offsets + np.arange(len(id_offsets)))[1:-1]
            yield from zip(
                batch["doc_id"].to_pylist(), np.split(terminated_ids, starts)
            )


def _encode_chunks(tokenizer: Tokenizer, chunks: list[str]) -> RaggedArray:
    ids, counts = [], []
    for start in range(0, len(chunks), _CHUNKS_PER_CALL):
        batch = chunks[start : start + _CHUNKS_PER_CALL]
        encoded = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(encoded.ids)
        counts.append(
            np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(batch))
        )
    return np.fromiter(chain.from_iterable(ids), np.int32), np.concatenate(counts)


def _is_splittable(tokenizer: Tokenizer, texts: pa.BinaryArray) -> np.ndarray:
    """Return a mask of the texts safe to split at :func:`_word_starts`. Others are encoded whole."""
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain_byte_level = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    splittable = np.full(len(texts), is_plain_byte_level)
    for token in tokenizer.get_added_tokens_decoder().values():
        splittable &= ~pc.match_substring(texts, token.content).to_numpy(
            zero_copy_only=False
        )
    return splittable


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which byte-level pre-tokenization splits in any context."""
    is_visible = (data > 0x20) & (data < 0x7F)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    # Non-ASCII whitespace has the UTF-8 lead byte C2, E1, E2 or E3.
    is_non_whitespace = (data > 0x20) & (data != 0xC2) & ((data < 0xE1) | (data > 0xE3))
    is_newline = data == ord("\n")
    is_boundary = np.zeros(len(data), bool)
    is_boundary[:-1] |= (data[:-1] == ord(" ")) & is_non_whitespace[1:]
    is_boundary[1:] |= is_letter[:-1] & is_visible[1:] & ~is_letter[1:]
    is_boundary[1:] |= is_visible[:-1] & is_newline[1:]
    is_boundary[2:] |= is_visible[:-2] & is_newline[1:-1] & is_non_whitespace[2:]
    return is_boundary
