"""Minimizer-based bucketing of text segments that may share a long substring.

A window is a substring of the minimum match length. Its seed is its minimizer: the smallest hash of
any of its substrings of half that length. Equal windows have equal seeds, and adjacent windows
usually share one. A seed's bucket key (the ``home`` column) identifies the page (fixed-size block
of a document) where it first occurs in the corpus. Bucketing by this key co-locates equal windows,
shuffles a duplicated page as a single segment, and excludes text whose seeds occur in no other
document.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freshet.llm.arrays import (
    Batches,
    changes,
    sliding_uint64,
    extract_byte_ranges,
    flatten_binary,
    flatten_lists,
    segment_ids,
    chunk_by_size,
    concat_ranges,
    slice_batches,
)
from freshet.llm.corpus import stored

Arrays = tuple[np.ndarray, ...]

MIN_WINDOW_BYTES = 16
_PAGE_BYTES = 4 << 10
_MAX_SEGMENT_BYTES = 16 << 10
_COMBINED_BYTES = 8 << 20
_HASH_BATCH_SIZE = 32 << 10
_COPY_BATCH_SIZE = 1 << 20
_SEGMENT_SCHEMA = "home long, doc_id long, version long, start long, text binary"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# With about one seed per 13 bytes, the seed shuffle is the largest. To keep its rows small, seeds
# are truncated to 48 bits, and the start offset, window count and role are packed into ``place``.
_SEED_MASK = 2**48 - 1
_COUNTS, _ROLES = 64, 4
_ALONE, _SHARED, _FOLLOWER = range(3)


def find_candidate_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return segments of ``texts`` (``doc_id``, ``text``, ``version``) that may be duplicated.

    The output columns are ``home``, ``doc_id``, ``version``, ``start`` and ``text``. If a substring
    of ``window`` bytes occurs in two documents, all its occurrences end up in the same bucket.
    """
    # A seed's role depends on its batch, so sort to keep batches deterministic across task retries.
    sorted_texts = texts.sortWithinPartitions("doc_id", "version").select(
        "doc_id", "text"
    )
    seeds_by_doc = (
        _find_shared_seeds(sorted_texts, window)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("place", "home")).alias("seeds"))
    )
    return texts.join(seeds_by_doc, "doc_id").mapInArrow(
        lambda batches: (
            segments
            for batch in slice_batches(batches)
            for segments in _extract_segments(batch, window)
        ),
        _SEGMENT_SCHEMA,
    )


def rebucket_segments(segments: DataFrame, window: int) -> DataFrame:
    """Split segments into shorter ones, bucketed by seeds of three quarters of the window length.

    All windows are kept and equal windows remain co-located, while those that only shared a page or
    a common phrase move to separate buckets.
    """

    def split_segments(batches: Batches) -> Batches:
        for batch in slice_batches(batches, _COPY_BATCH_SIZE // 8):
            data, offsets = flatten_binary(batch["text"])
            rows, starts, counts, seeds = _find_seed_runs(
                data, offsets, window, 3 * window // 4
            )
            yield pa.record_batch(
                {
                    "home": seeds,
                    "doc_id": batch["doc_id"].take(rows),
                    "version": batch["version"].take(rows),
                    "start": batch["start"].to_numpy()[rows] + starts,
                    "text": extract_byte_ranges(
                        data, offsets[rows] + starts, counts + window - 1
                    ),
                }
            )

    return segments.mapInArrow(split_segments, _SEGMENT_SCHEMA)


def _find_shared_seeds(texts: DataFrame, window: int) -> DataFrame:
    """Return ``doc_id``, ``place`` and ``home`` for each occurrence of a multi-document seed.

    To avoid skew from hot seeds, only the first occurrence in each input batch (the leader) is
    partitioned by seed alone. The rest (its followers) are salted and get their bucket key through
    a join whose skewed partitions Spark can split.
    """
    seeds = texts.mapInArrow(
        lambda batches: (
            _extract_seeds(batch, window)
            for batch in slice_batches(batches, _COMBINED_BYTES)
        ),
        "seed long, doc_id long, place long",
    )
    role = F.col("place") % _ROLES
    is_follower = role == _FOLLOWER
    page_key = F.xxhash64(
        "doc_id", F.expr(f"place div {_ROLES * _COUNTS * _PAGE_BYTES}")
    )
    salt = F.when(is_follower, F.col("doc_id"))
    window_spec = Window.partitionBy("seed", salt).orderBy("doc_id", "place")
    full_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_shared = (role == _SHARED) | (
        F.first("doc_id").over(full_frame) < F.last("doc_id").over(full_frame)
    )
    candidates = stored(
        seeds.withColumns(
            {"home": F.first(page_key).over(full_frame), "is_shared": is_shared}
        )
        .where(is_follower | F.col("is_shared"))
        .select(
            "seed", "doc_id", "place", F.when(~is_follower, F.col("home")).alias("home")
        )
    )
    leaders = candidates.where(~is_follower)
    seed_buckets = leaders.select("seed", "home").distinct()
    return leaders.unionByName(
        candidates.where(is_follower).drop("home").join(seed_buckets, "seed")
    ).drop("seed")


def _extract_seeds(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    rows, starts, counts, seeds = _find_seed_runs(
        *flatten_binary(batch["text"]), window, window // 2
    )
    doc_ids = batch["doc_id"].to_numpy()[rows]
    packed_runs = (starts * _COUNTS + counts) * _ROLES + _assign_seed_roles(
        seeds, doc_ids
    )
    return pa.record_batch({"seed": seeds, "doc_id": doc_ids, "place": packed_runs})


def _find_seed_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, seed_length: int
) -> Arrays:
    """Return the row, start offset, window count and seed of each run of same-seed windows."""
    starts, seeds = _find_seed_changes(data, offsets, window, seed_length)
    rows = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(np.append(starts[1:], len(data)), offsets[rows + 1] - window + 1)
    runs, starts, counts = _split_ranges(
        starts - offsets[rows], (ends - starts).clip(0), _COUNTS - 1
    )
    return rows[runs], starts, counts, seeds[runs]


def _find_seed_changes(
    data: np.ndarray, offsets: np.ndarray, window: int, seed_length: int
) -> Arrays:
    """Return the offsets and seeds of the windows where a text starts or the seed changes."""
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = True
    results = [np.empty((2, 0), np.int64)]
    for start in range(0, len(data) - window + 1, _HASH_BATCH_SIZE):
        overlap = min(start, 1)
        chunk = data[start - overlap : start + _HASH_BATCH_SIZE + window - 1]
        seeds = _compute_window_seeds(chunk, window, seed_length)
        is_new_seed = changes(seeds)[overlap:]
        run_starts = np.flatnonzero(
            is_new_seed | is_text_start[start : start + len(is_new_seed)]
        )
        results.append(
            np.stack([start + run_starts, seeds[overlap + run_starts] & _SEED_MASK])
        )
    return tuple(np.concatenate(results, axis=1))


def _compute_window_seeds(
    data: np.ndarray, window: int, seed_length: int
) -> np.ndarray:
    words = sliding_uint64(data)
    hashes = np.zeros(len(data) - seed_length + 1, np.uint64)
    for shift in [*range(0, seed_length - 8, 8), seed_length - 8]:
        hashes ^= words[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 29
    min_hashes, width = hashes.view(np.int64), 1
    while step := min(width, window - seed_length + 1 - width):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    return min_hashes


def _assign_seed_roles(seeds: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Assign a role to each seed occurrence in a batch.

    A seed's first occurrence is ``_SHARED`` if another document in the batch contains the seed, and
    ``_ALONE`` otherwise. Later occurrences are ``_FOLLOWER``.
    """
    doc_order = np.argsort(doc_ids, kind="stable")
    codes = pa.array(seeds[doc_order]).dictionary_encode().indices.to_numpy()
    leaders = doc_order[changes(np.maximum.accumulate(codes))]
    roles = np.full(len(seeds), _FOLLOWER)
    roles[leaders] = _ALONE
    roles[leaders[codes[doc_ids[doc_order] != doc_ids[leaders][codes]]]] = _SHARED
    return roles


def _extract_segments(batch: pa.RecordBatch, window: int) -> Batches:
    """Merge each document's adjacent same-bucket windows into segments and extract their bytes."""
    data, offsets = flatten_binary(batch["text"])
    seeds, n_seeds = flatten_lists(batch["seeds"])
    rows = segment_ids(n_seeds)
    packed_runs = seeds.field("place").to_numpy()
    sort_order = np.lexsort([packed_runs, rows])
    buckets = seeds.field("home").to_numpy()[sort_order]
    starts, counts = np.divmod(packed_runs[sort_order] // _ROLES, _COUNTS)
    group_starts = np.flatnonzero(
        changes(rows, buckets) | (starts != np.roll(starts + counts, 1))
    )
    rows = rows[group_starts]
    buckets = buckets[group_starts]
    starts = starts[group_starts]

    # Rows with the same id receive each other's seeds in the join, so offsets may be out of bounds.
    max_counts = (np.diff(offsets)[rows] - window + 1 - starts).clip(0)
    counts = np.minimum(np.add.reduceat(counts, group_starts), max_counts)
    range_ids, starts, counts = _split_ranges(starts, counts, _MAX_SEGMENT_BYTES)
    rows = rows[range_ids]
    buckets = buckets[range_ids]
    lengths = counts + window - 1
    for chunk in chunk_by_size(lengths, _COPY_BATCH_SIZE):
        yield pa.record_batch(
            {
                "home": buckets[chunk],
                "doc_id": batch["doc_id"].take(rows[chunk]),
                "version": batch["version"].take(rows[chunk]),
                "start": starts[chunk],
                "text": extract_byte_ranges(
                    data, offsets[rows[chunk]] + starts[chunk], lengths[chunk]
                ),
            }
        )


def _split_ranges(starts: np.ndarray, lengths: np.ndarray, max_length: int) -> Arrays:
    """Split ranges every ``max_length`` and return each part's range index, start and length."""
    n_parts = -(-lengths // max_length)
    range_ids = segment_ids(n_parts)
    part_offsets = concat_ranges(np.zeros_like(n_parts), n_parts) * max_length
    return (
        range_ids,
        starts[range_ids] + part_offsets,
        np.minimum(lengths[range_ids] - part_offsets, max_length),
    )
