"""Near-duplicate document detection using the Hamming distance between SimHash fingerprints."""

from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freshet.llm.anchors import choose_num_blocks, find_near_duplicate_edges
from freshet.llm.arrays import Batches, slice_batches
from freshet.llm.components import connected_components
from freshet.llm.corpus import as_bytes, stored, unique_column_name, version
from freshet.operators.combine import lookup_join

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
_SHINGLE_BATCH_SIZE = np.iinfo(np.uint16).max


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the unsigned SimHash of UTF-8 text: the bits set in over half of its shingle hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Each shingle is joined
    with spaces and hashed with XXH64. Text with fewer than ``shingle_words`` words forms a single
    shingle, and text with no words returns 0.
    """
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        partial(xxhash.xxh64_digest, seed=HASH_SEED), map(b" ".join, zip(*shifted))
    )
    bit_votes = np.zeros(64, np.int64)
    while hash_batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes())


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    blocks: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (as a signed long) and ``component_id`` for each row.

    Fingerprints are connected when their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest ``doc_id`` in the connected component. Null and empty texts
    have fingerprint 0 and are matched normally. Duplicate rows are kept. Rows with a null id are
    matched too, but a component containing only such rows has a null ``component_id``.

    ``blocks`` only affects performance. By default it is derived from the number of distinct
    fingerprints; see :func:`freshet.llm.anchors.choose_num_blocks`.
    """
    members = _assign_fingerprint_groups(docs, shingle_words, max_distance, blocks)
    component_ids = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return lookup_join(members, component_ids, ["group"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    blocks: int | None = None,
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept, with nulls ordered last. Ties are broken by a hash
    of the text, and exact duplicates are reduced to one row.
    """
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "version")
    min_key_col, join_key_col, row_number_col = [
        unique_column_name(docs, name) for name in ("first", "version", "copy")
    ]
    canonical_keys = (
        _assign_fingerprint_groups(docs, shingle_words, max_distance, blocks)
        .groupBy("group")
        .agg(F.min(sort_key).alias(min_key_col))
        .select(min_key_col)
    )
    join_key = F.struct(F.isnull("doc_id"), F.col("doc_id").cast("long"), version())
    keyed_docs = docs.withColumn(
        join_key_col, join_key.cast(canonical_keys.schema[min_key_col].dataType)
    )
    return (
        keyed_docs.withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy(join_key_col).orderBy("text")),
        )
        .where(F.col(row_number_col) == 1)
        .join(canonical_keys, F.col(join_key_col) == F.col(min_key_col), "left_semi")
        .drop(join_key_col, row_number_col)
    )


def _assign_fingerprint_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, blocks: int | None
) -> DataFrame:
    """Fingerprint each row and set ``group`` to the smallest fingerprint in its component."""

    def compute_fingerprints(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            unsigned = [
                simhash(text, shingle_words) for text in batch["text"].to_pylist()
            ]
            signed = pa.array(np.array(unsigned, np.uint64).view(np.int64))
            yield batch.drop_columns("text").append_column("fingerprint", signed)

    texts = as_bytes(docs, version().alias("version"))
    fingerprints = stored(
        texts.mapInArrow(
            compute_fingerprints, "doc_id long, version long, fingerprint long"
        )
    )
    distinct_fingerprints = stored(fingerprints.select("fingerprint").distinct())
    if blocks is None:
        blocks = choose_num_blocks(distinct_fingerprints.count(), max_distance)
    edges = find_near_duplicate_edges(distinct_fingerprints, max_distance, blocks)
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    return fingerprints.join(components, "fingerprint", "left").select(
        "doc_id",
        "version",
        "fingerprint",
        F.coalesce("parent", "fingerprint").alias("group"),
    )
