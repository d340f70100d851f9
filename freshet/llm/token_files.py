"""Read and write tokenized corpora with random access to individual documents.

A corpus is a folder of :mod:`freshet.llm.seekable_frames` files and a Parquet ``manifest`` that
lists them in order. Each task attempt writes uniquely named files, and Spark commits manifest rows
only for successful attempts, so orphaned files from a lost executor are never read.

Tasks access the folder through Arrow's file systems: a shared mount, HDFS, S3 or GCS.
"""

import uuid
from collections.abc import Collection, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from freshet.llm.arrays import Batches
from freshet.llm.corpus import as_bytes, stored, version
from freshet.llm.seekable_frames import FrameReader, FrameWriter
from freshet.llm.tokenizing import DocumentEncoder
from freshet.operators.ordered import OrderedGroups
from freshet.sources import files

TOKENS_PER_FILE = 1 << 27
COMPRESSION_LEVEL = 3
_MAX_DOCS_PER_FILE = 1 << 18
_WRITE_BUFFER_BYTES = 1 << 20
_FILE_STAT_COLUMNS = (
    "task",
    "part",
    "first_doc_id",
    "last_doc_id",
    "n_documents",
    "n_tokens",
)
_FILE_STATS_SCHEMA = pa.schema(
    [("file", pa.string()), *[(name, pa.int64()) for name in _FILE_STAT_COLUMNS]]
)


def write_token_files(
    docs: DataFrame,
    encoder: DocumentEncoder,
    folder: str,
    file_tokens: int = TOKENS_PER_FILE,
    level: int = COMPRESSION_LEVEL,
) -> None:
    """Encode ``docs`` and write them in ascending ``doc_id`` order to the absolute path ``folder``.

    A file rolls over after the document that brings it to ``file_tokens``. Null or empty text is
    encoded as just the end token. Null ids sort first; rows with the same id are all written,
    ordered by a hash of their text. Empty input produces an empty manifest. Raises
    ``FileExistsError`` rather than overwriting an existing corpus.
    """
    if files.exists(docs.sparkSession, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a corpus")
    id_bytes = 2 if encoder.largest_id() < 1 << 16 else 4

    def write_file(file_name: str, documents: Iterator[tuple]) -> FrameWriter:
        file_system, path = FileSystem.from_uri(folder)
        file_system.create_dir(path)
        with file_system.open_output_stream(
            f"{path}/{file_name}", None, _WRITE_BUFFER_BYTES
        ) as stream:
            writer = FrameWriter(stream, id_bytes, level)
            for document in documents:
                writer.add(*document)
                if (
                    writer.n_tokens >= file_tokens
                    or len(writer.doc_ids) >= _MAX_DOCS_PER_FILE
                ):
                    break
            writer.finish()
        return writer

    def write_partition(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        documents = encoder.encode(batches)
        for file_index, first_doc in enumerate(documents):
            file_name = (
                f"tokens-{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex}.zst"
            )
            writer = write_file(file_name, chain([first_doc], documents))
            row = (
                file_name,
                partition_id,
                file_index,
                first_doc[0],
                writer.doc_ids[-1],
                len(writer.doc_ids),
                writer.n_tokens,
            )
            yield pa.record_batch([[value] for value in row], schema=_FILE_STATS_SCHEMA)

    file_stats = stored(
        as_bytes(docs, version().alias("version"))
        .orderBy("doc_id", "version")
        .mapInArrow(write_partition, from_arrow_schema(_FILE_STATS_SCHEMA))
    )
    ordered_files = OrderedGroups(file_stats, [], ["task", "part"])
    totals = ordered_files.running_totals(file_stats, {"end": F.col("n_tokens")})
    manifest = totals.select(
        *file_stats.columns, (F.col("end") - F.col("n_tokens")).alias("start")
    )
    manifest.drop("task", "part").write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read a tokenized corpus, optionally filtered to the given ``doc_ids``.

    The columns are ``doc_id``, ``start`` (the document's token offset in the corpus), ``n_tokens``,
    and ``ids`` as little-endian unsigned 32-bit integers. Files are pruned by ``doc_id`` range, and
    only the frames of requested documents are fetched. A corrupt frame fails the job.
    """
    requested_ids = (
        None if doc_ids is None else np.unique(np.fromiter(doc_ids, np.int64))
    )

    def read_file(reader: FrameReader, token_offset: int) -> Batches:
        frame_indices = range(len(reader.doc_ids))
        if requested_ids is not None:
            frame_indices = pc.indices_nonzero(
                pc.is_in(reader.doc_ids, pa.array(requested_ids))
            ).to_numpy()
        for batch_indices, documents in reader.read(frame_indices):
            yield pa.record_batch(
                {
                    "doc_id": reader.doc_ids.take(batch_indices),
                    "start": token_offset + reader.starts[batch_indices],
                    "n_tokens": [len(ids) for ids in documents],
                    "ids": [ids.astype("<u4").tobytes() for ids in documents],
                }
            )

    def read_partition(batches: Batches) -> Batches:
        file_system, path = FileSystem.from_uri(folder)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{path}/{entry['file']}") as file:
                yield from read_file(FrameReader(file), entry["start"])

    manifest = spark.read.parquet(f"{folder}/manifest")
    if requested_ids is not None:
        manifest = _prune_files_by_doc_ids(manifest, requested_ids)
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _prune_files_by_doc_ids(
    manifest: DataFrame, requested_ids: np.ndarray
) -> DataFrame:
    """Keep files whose ``doc_id`` range contains any of ``requested_ids``, which must be sorted."""

    def filter_by_id_range(batches: Batches) -> Batches:
        for batch in batches:
            min_ids = batch["first_doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
            max_ids = batch["last_doc_id"].to_numpy()
            yield batch.filter(
                requested_ids.searchsorted(min_ids)
                < requested_ids.searchsorted(max_ids, "right")
            )

    return manifest.where("last_doc_id IS NOT NULL").mapInArrow(
        filter_by_id_range, manifest.schema
    )
