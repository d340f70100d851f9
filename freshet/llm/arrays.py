"""Executor-side helpers for ragged arrays: strings or lists stored as a flat buffer plus offsets."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment ``lengths`` to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flattened ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def find_roots(parents: np.ndarray) -> np.ndarray:
    """Return the root of each node in a forest where roots are their own parents."""
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices that exceed ``target_size`` by less than their last item."""
    starts = np.flatnonzero(
        changes(lengths_to_offsets(sizes)[:-1] // target_size)
    ).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(sizes)]))


def slice_batches(batches: Batches, target_bytes: int = SLICE_BYTES) -> Batches:
    """Split batches into slices of about ``target_bytes`` of ``text`` to bound memory usage."""
    for batch in batches:
        for chunk in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch[chunk]


def flatten_binary(column: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the value offsets of a binary column without nulls."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(column) + 1, 4 * column.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary column from a byte buffer and offsets. Inverse of :func:`flatten_binary`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.BinaryArray:
    """Extract the given byte ranges of ``data`` into a binary column."""
    return build_binary_column(
        data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )


def flatten_lists(column: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements and list lengths of a list column without nulls."""
    return column.flatten(), column.value_lengths().to_numpy().astype(np.int64)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a uint64 at every byte offset from 0 to ``len(data)`` inclusive.

    Values are little-endian, and ``data`` is zero-padded at the end.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,)).copy()
