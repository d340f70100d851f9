"""Pack documents into training sequences using bounded-space best-fit bin packing.

Each task reads its documents once and keeps a bounded number of sequences open. The sequences still
open when tasks end are merged in a second step, and only those few are shuffled.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import count, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from freshet.llm.arrays import Batches
from freshet.llm.corpus import as_bytes, stored
from freshet.llm.tokenizing import DocumentEncoder

SEQUENCE_TOKENS = 1024
MAX_OPEN_SEQUENCES = 64
MAX_PADDING = 8
_TASKS_PER_MERGE = 8
_SEQUENCE_BITS = 36
_ID_BYTES = 4
_PIECES_PER_BATCH = 1024
_INT_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_SCHEMA = pa.schema(
    [
        *[(name, pa.int64()) for name in _INT_COLUMNS],
        ("ids", pa.binary()),
        ("is_leftover", pa.bool_()),
    ]
)


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, as little-endian unsigned 32-bit integers."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: memoryview

    @property
    def length(self) -> int:
        """The number of tokens."""
        return len(self.ids) // _ID_BYTES

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split the piece into its first ``length`` tokens and the remainder."""
        head = self.ids[: length * _ID_BYTES]
        tail = self.ids[length * _ID_BYTES :]
        return self._replace(ids=head), self._replace(
            start=self.start + length, ids=tail
        )


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, most_open: int, max_padding: int
) -> Iterator[list[Piece]]:
    """Pack a stream of pieces into sequences, keeping at most ``most_open`` open at a time.

    Full-length sequences are split off each piece first. The remainder goes into the fullest open
    sequence it fits. If it fits none and the limit is reached, the fullest sequence is closed. If
    that one would need more than ``max_padding`` padding tokens, the start of the piece fills it.
    """
    get_space = itemgetter(0)
    open_bins: list[tuple[int, list[Piece]]] = []
    for piece in pieces:
        while piece.length >= capacity:
            head, piece = piece.cut(capacity)
            yield [head]
        if not piece.length:
            continue
        if len(open_bins) == most_open and get_space(open_bins[-1]) < piece.length:
            space, sequence = open_bins.pop(0)
            if space > max_padding:
                head, piece = piece.cut(space)
                sequence.append(head)
            yield sequence
        best_fit = bisect_left(open_bins, piece.length, key=get_space)
        space, sequence = (
            open_bins.pop(best_fit) if best_fit < len(open_bins) else (capacity, [])
        )
        sequence.append(piece)
        if space == piece.length:
            yield sequence
        else:
            insort(open_bins, (space - piece.length, sequence), key=get_space)
    yield from (sequence for _, sequence in open_bins)


def pack_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    capacity: int = SEQUENCE_TOKENS,
    most_open: int = MAX_OPEN_SEQUENCES,
    max_padding: int = MAX_PADDING,
) -> DataFrame:
    """Tokenize documents and pack them, in pieces, into sequences of at most ``capacity`` tokens.

    Each row is a piece, with its ``doc_id``, its ``start`` in the document, its ``length``, the
    document's ``doc_tokens``, its ``sequence_id``, its ``offset`` in that sequence, and its ``ids``
    as little-endian unsigned 32-bit integers. Every token is in exactly one piece. At most one
    sequence per eight input partitions needs more than ``max_padding`` padding tokens. Sequence ids
    are unique but not consecutive.

    A null or empty text yields only the end token. Duplicate rows and rows with a null id are each
    packed.
    """

    def pack_partition(batches: Batches) -> Batches:
        documents = (
            Piece(doc_id, 0, len(ids), memoryview(ids.astype("<u4").tobytes()))
            for doc_id, ids in encoder.encode(batches)
        )
        sequences = pack_best_fit(documents, capacity, most_open, max_padding)
        return _sequences_to_batches(
            sequences, 2 * TaskContext.get().partitionId(), capacity - max_padding
        )

    def merge_leftovers(key: tuple[pa.Scalar], leftovers: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("sequence_id", "ascending"),
            ("offset", "ascending"),
        ]
        pieces = [
            Piece(
                row["doc_id"], row["start"], row["doc_tokens"], memoryview(row["ids"])
            )
            for row in leftovers.sort_by(sort_keys).to_pylist()
        ]
        sequences, remaining_pieces = [], []
        for sequence in pack_best_fit(pieces, capacity, len(pieces), max_padding):
            if _count_tokens(sequence) >= capacity - max_padding:
                sequences.append(sequence)
            else:
                remaining_pieces.extend(sequence)
        sequences.extend(pack_best_fit(remaining_pieces, capacity, 1, max_padding))
        return pa.Table.from_batches(
            _sequences_to_batches(sequences, 2 * key[0].as_py() + 1, 0), _SCHEMA
        )

    schema = from_arrow_schema(_SCHEMA)
    packed = stored(as_bytes(docs).mapInArrow(pack_partition, schema))
    merged = (
        packed.where("is_leftover")
        .withColumn(
            "merger",
            F.expr(f"sequence_id div {2 * _TASKS_PER_MERGE << _SEQUENCE_BITS}"),
        )
        .groupBy("merger")
        .applyInArrow(merge_leftovers, schema)
    )
    return packed.where("NOT is_leftover").union(merged).drop("is_leftover")


def assemble_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return each sequence's ``sequence_id``, ``n_tokens``, ``piece_offsets`` and padded ``ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded = F.rpad(
        ids, capacity * _ID_BYTES, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
    )


def _count_tokens(sequence: list[Piece]) -> int:
    return sum(piece.length for piece in sequence)


def _sequences_to_batches(
    sequences: Iterable[list[Piece]], id_prefix: int, min_tokens: int
) -> Batches:
    """Yield batches of one row per piece. The sequence ``id_prefix`` must be unique to the task."""

    def iter_rows() -> Iterator[tuple]:
        for sequence_id, sequence in zip(count(id_prefix << _SEQUENCE_BITS), sequences):
            offset = 0
            is_leftover = _count_tokens(sequence) < min_tokens
            for piece in sequence:
                metadata = piece.doc_id, piece.start, piece.length, piece.doc_tokens
                yield *metadata, sequence_id, offset, bytes(piece.ids), is_leftover
                offset += piece.length

    rows = iter_rows()
    while batch := list(islice(rows, _PIECES_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*batch))), schema=_SCHEMA)
