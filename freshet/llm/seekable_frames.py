"""The token file format: Zstandard's seekable format with one frame per document.

    frame, ...    a document's token ids as little-endian unsigned integers, compressed separately
    directory     a skippable frame: the token id width in bytes, then each document's id
    seek table    a skippable frame: each frame's compressed size, uncompressed size and checksum

Any Zstandard tool can decompress a whole file to its token ids. The directory and seek table let a
reader fetch and decompress individual documents.
"""

import struct
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from freshet.llm.arrays import changes, lengths_to_offsets

# Magic numbers and layouts of the Zstandard seekable format, and of our directory.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_DIRECTORY_MAGIC = 0x184D2A50
_CHECKSUM_FLAG = 0x80
_HEADER, _FOOTER = "<II", "<IBI"
_HEADER_BYTES = struct.calcsize(_HEADER)
_FOOTER_BYTES = struct.calcsize(_FOOTER)
_SEEK_ENTRY_DTYPE = np.dtype(
    [("compressed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")]
)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_unnamed", "?")])
_READ_BYTES = 1 << 20


class CorruptTokenFile(OSError):
    """Raised when a token file is truncated or a frame fails decompression or validation."""


class FrameWriter:
    """Writes documents to a stream. Call :meth:`finish` to complete the file."""

    def __init__(self, stream: BinaryIO, id_bytes: int, level: int):
        self._stream = stream
        self._id_bytes = id_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[tuple[int, int, int]] = []
        self.doc_ids: list[int | None] = []
        self.n_tokens = 0

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        """Append a document as a separate frame."""
        uncompressed = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        self._write(self._compressor.compress(uncompressed), uncompressed)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        """Append the directory and the seek table."""
        doc_entries = np.array(
            [(doc_id or 0, doc_id is None) for doc_id in self.doc_ids], _DOCUMENT_DTYPE
        )
        directory = zstandard.ZstdCompressor(write_checksum=True).compress(
            bytes([self._id_bytes]) + doc_entries.tobytes()
        )
        self._write(_pack_skippable_frame(_DIRECTORY_MAGIC, directory), b"")
        footer = struct.pack(_FOOTER, len(self._entries), _CHECKSUM_FLAG, _FOOTER_MAGIC)
        seek_table = np.array(self._entries, _SEEK_ENTRY_DTYPE).tobytes() + footer
        self._stream.write(_pack_skippable_frame(_SEEK_TABLE_MAGIC, seek_table))

    def _write(self, frame: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame)
        self._entries.append((len(frame), len(uncompressed), _checksum(uncompressed)))


class FrameReader:
    """Random-access reader for a token file.

    ``doc_ids`` holds the document ids, and ``starts`` each document's token offset in the file.
    """

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        n_frames, _, magic = struct.unpack(_FOOTER, self._tail(_FOOTER_BYTES))
        if magic != _FOOTER_MAGIC:
            raise CorruptTokenFile("the file does not end in a seek table")
        seek_table = self._tail(n_frames * _SEEK_ENTRY_DTYPE.itemsize + _FOOTER_BYTES)
        self._entries = np.frombuffer(seek_table, _SEEK_ENTRY_DTYPE, n_frames)
        self._offsets = lengths_to_offsets(self._entries["compressed"])

        directory = self._decompress(
            self._frames(n_frames - 1, n_frames)[_HEADER_BYTES:]
        )
        doc_entries = np.frombuffer(directory, _DOCUMENT_DTYPE, offset=1)
        self._id_bytes = directory[0]
        self.doc_ids = pa.array(
            doc_entries["doc_id"].copy(), mask=doc_entries["is_unnamed"].copy()
        )
        self.starts = lengths_to_offsets(self._entries["plain"] // self._id_bytes)[
            : len(doc_entries)
        ]

    def read(
        self, indices: Iterable[int]
    ) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """Read the frames at ``indices``, yielding batches of (frame indices, token id arrays).

        Reads of adjacent frames are coalesced, and each frame is verified against its checksum.
        """
        indices = np.fromiter(indices, np.int64)
        is_run_start = changes(
            indices - np.arange(len(indices)), self._offsets[indices] // _READ_BYTES
        )
        for run in np.split(indices, np.flatnonzero(is_run_start))[1:]:
            data = memoryview(self._frames(run[0], run[-1] + 1))
            starts = self._offsets[run] - self._offsets[run[0]]
            yield run, [
                self._unpack(index, data[start:]) for index, start in zip(run, starts)
            ]

    def _unpack(self, index: int, data: memoryview) -> np.ndarray:
        compressed_size, expected_size, checksum = self._entries[index].item()
        uncompressed = self._decompress(data[:compressed_size])
        if len(uncompressed) != expected_size or _checksum(uncompressed) != checksum:
            raise CorruptTokenFile(
                f"document {self.doc_ids[index]} does not match its checksum"
            )
        return np.frombuffer(uncompressed, f"<u{self._id_bytes}")

    def _decompress(self, frame: bytes) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptTokenFile(f"a frame cannot be unpacked: {error}") from error

    def _frames(self, start_frame: int, end_frame: int) -> bytes:
        start, stop = self._offsets[[start_frame, end_frame]].tolist()
        return self._file.read_at(stop - start, start)

    def _tail(self, n_bytes: int) -> bytes:
        if n_bytes > self._file.size():
            raise CorruptTokenFile("the file is shorter than its seek table")
        return self._file.read_at(n_bytes, self._file.size() - n_bytes)


def _pack_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(payload)) + payload


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF
