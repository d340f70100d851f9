"""Exact cross-document substring deduplication using run-length BWT indexes.

Candidate segments that may share a substring are bucketed together
(:mod:`freshet.llm.shared_stretches`). Each bucket is highly repetitive and is indexed within a task
(:mod:`freshet.llm.run_length_index`), where matching statistics identify the long matches. The
result is exact: hashes are only used for bucketing, and matches are found by comparing bytes.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshet.llm.arrays import (
    Batches,
    extract_byte_ranges,
    flatten_binary,
    flatten_lists,
    chunk_by_size,
    concat_ranges,
    find_roots,
)
from freshet.llm.corpus import (
    as_bytes,
    doc_id,
    stored,
    unique_column_name,
    version,
    text_or_empty,
)
from freshet.llm.expressions import let
from freshet.llm.run_length_index import RunLengthIndex
from freshet.llm.shared_stretches import (
    MIN_WINDOW_BYTES,
    rebucket_segments,
    find_candidate_segments,
)
from freshet.operators.combine import lookup_join, union_all

MIN_BYTES = 50
INDEX_BYTES = 256 << 10
# Fixed cost of processing a segment, on top of indexing it, in equivalent bytes of text.
_SEGMENT_OVERHEAD = 200
_RANGE_COLUMNS = ("doc_id", "version", "start", "end")
_DOC_ID_SENTINEL = np.iinfo(np.int64).max


def find_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, index_bytes: int = INDEX_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A byte of the UTF-8 text is removed if it is part of a substring of length ``min_bytes`` that
    also occurs in a document with a smaller ``doc_id``. Matching uses the original input, and
    repeats within a single document are kept. Spans are the maximal removed byte ranges, given as
    ``start`` and exclusive ``end``.

    Null text is treated as empty. Rows with the same id each produce a result and are not
    deduplicated against each other. Rows with a null id are kept but excluded from matching.
    ``index_bytes`` is the approximate amount of text per index; it bounds task memory and does not
    affect the result.
    """
    spans_df = _add_repeat_spans(
        docs.select(doc_id(), "text"), "spans", min_bytes, index_bytes
    )
    return spans_df.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "spans",
        _remove_spans(F.col("spans"), _bytes_between).cast("binary").alias("kept"),
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, index_bytes: int = INDEX_BYTES
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from ``text``, keeping all rows and columns.

    Partially covered characters are removed entirely, so the text remains valid UTF-8. Text with no
    spans, including null, is unchanged. Fully duplicated text becomes an empty string.
    """
    spans_col = unique_column_name(docs, "spans")
    deduped_text = F.when(
        F.size(spans_col) > 0, _remove_spans(F.col(spans_col), _characters_between)
    )
    return (
        _add_repeat_spans(docs, spans_col, min_bytes, index_bytes)
        .withColumn("text", deduped_text.otherwise(F.col("text")))
        .drop(spans_col)
    )


def _add_repeat_spans(
    docs: DataFrame, output_col: str, window: int, index_bytes: int
) -> DataFrame:
    if window < MIN_WINDOW_BYTES:
        raise ValueError(f"repeats must be at least {MIN_WINDOW_BYTES} bytes long")
    texts = as_bytes(docs, version().alias("version")).where(
        F.col("doc_id").isNotNull()
    )
    spans_df = _merge_ranges(
        _find_repeated_ranges(
            find_candidate_segments(texts, window), window, index_bytes
        )
    )
    doc_spans = F.col(output_col)
    join_condition = (F.col("doc_id") == doc_spans["doc_id"]) & (
        version() == doc_spans["version"]
    )
    joined = docs.join(
        stored(spans_df).select(F.struct("*").alias(output_col)), join_condition, "left"
    )
    return joined.withColumn(output_col, F.coalesce(doc_spans["spans"], F.array()))


def _find_repeated_ranges(
    segments: DataFrame, window: int, index_bytes: int
) -> DataFrame:
    """Return possibly overlapping byte ranges covering every window seen in an earlier document.

    A bucket too large for one index is split across several. Each index resolves all but its own
    earliest occurrences of a window. These unresolved windows are assigned to finer buckets and
    indexed again. The few still in oversized buckets fall back to a join on the window bytes.
    """
    range_dfs = []
    for _ in ("by page", "by seed"):
        matched = _match_segments(stored(segments), window, index_bytes)
        range_dfs.append(matched.where("text IS NULL").select(*_RANGE_COLUMNS))
        unresolved = matched.where("text IS NOT NULL")
        if unresolved.isEmpty():
            return union_all(range_dfs)
        segments = rebucket_segments(unresolved, window)

    start, shift = F.col("start"), F.col("shift")
    windows = (
        unresolved.withColumn(
            "shift", F.explode(F.sequence(F.lit(0), F.length("text") - window))
        )
        .withColumns({"start": start + shift, "end": start + shift + window})
        .select(*_RANGE_COLUMNS, F.substring("text", shift + 1, window).alias("bytes"))
    )
    min_doc_ids = windows.groupBy("bytes").agg(F.min("doc_id").alias("earliest"))
    duplicates = lookup_join(windows, min_doc_ids, ["bytes"], "inner").where(
        "doc_id > earliest"
    )
    return union_all([*range_dfs, duplicates.select(*_RANGE_COLUMNS)])


def _match_segments(segments: DataFrame, window: int, index_bytes: int) -> DataFrame:
    """Index each bucket and return duplicate ranges (null ``text``) and unresolved ranges."""
    oversized_buckets = (
        segments.groupBy("home")
        .agg(
            F.ceil(F.sum(F.length("text") + _SEGMENT_OVERHEAD) / index_bytes).alias(
                "n_parts"
            )
        )
        .where("n_parts > 1")
    )
    groups = (
        segments.join(stored(oversized_buckets), "home", "left")
        .withColumn("part", F.pmod(F.xxhash64("doc_id", "version", "start"), "n_parts"))
        .repartition("home", "part")
        .groupBy("home", "part")
        .agg(
            F.collect_list(F.struct("doc_id", "version", "start", "text")).alias(
                "stretches"
            ),
            F.sum(F.length("text")).alias("n_bytes"),
        )
        .select("stretches", "n_bytes", F.col("part").isNotNull().alias("is_partial"))
    )

    def match_partition(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in chunk_by_size(batch["n_bytes"].to_numpy(), index_bytes):
                yield from _match_groups(batch[chunk], window)

    schema = "doc_id long, version long, start long, end long, text binary"
    return stored(groups.mapInArrow(match_partition, schema))


def _match_groups(groups: pa.RecordBatch, window: int) -> Batches:
    """Yield duplicate ranges, then ranges that may still match in other parts of a split bucket."""
    segments, n_segments = flatten_lists(groups["stretches"])
    data, offsets = flatten_binary(segments.field("text"))
    lengths = np.diff(offsets)
    doc_ids = segments.field("doc_id").to_numpy()
    is_window_start = _window_start_mask(offsets, window)
    min_doc_ids = _find_min_doc_ids(segments.field("text"), doc_ids, window)
    is_repeat = min_doc_ids < np.repeat(doc_ids, lengths)
    is_partial = np.repeat(
        groups["is_partial"].to_numpy(zero_copy_only=False), n_segments
    )

    for mask, is_resolved in (is_repeat, True), (
        ~is_repeat & is_partial.repeat(lengths),
        False,
    ):
        edges = np.flatnonzero(np.diff(mask & is_window_start, prepend=False))
        run_starts = edges[::2]
        sizes = edges[1::2] - edges[::2] + window - 1
        rows = np.searchsorted(offsets, run_starts, "right") - 1
        starts = segments.field("start").to_numpy()[rows] + run_starts - offsets[rows]
        content = (
            pa.nulls(len(rows), pa.binary())
            if is_resolved
            else extract_byte_ranges(data, run_starts, sizes)
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids[rows],
                "version": segments.field("version").take(rows),
                "start": starts,
                "end": starts + sizes,
                "text": content,
            }
        )


def _find_min_doc_ids(
    texts: pa.BinaryArray, doc_ids: np.ndarray, window: int
) -> np.ndarray:
    """Return the smallest document id containing the window at each byte offset of ``texts``.

    Texts are deduplicated before indexing. Full-window matches link all occurrences of a window to
    a common root.
    """
    dict_encoded = texts.dictionary_encode()
    codes, (data, offsets) = dict_encoded.indices.to_numpy(), flatten_binary(
        dict_encoded.dictionary
    )
    lengths = np.diff(offsets)
    min_id_by_text = np.full(len(lengths), _DOC_ID_SENTINEL)
    np.minimum.at(min_id_by_text, codes, doc_ids)

    sources, match_lengths = RunLengthIndex(data).matching_statistics(window)
    roots = find_roots(np.where(match_lengths == window, sources, np.arange(len(data))))
    is_window_start = _window_start_mask(offsets, window)
    min_id_by_root = np.full(len(data), _DOC_ID_SENTINEL)
    np.minimum.at(
        min_id_by_root,
        roots[is_window_start],
        np.repeat(min_id_by_text, lengths)[is_window_start],
    )
    return min_id_by_root[roots][concat_ranges(offsets[codes], lengths[codes])]


def _window_start_mask(offsets: np.ndarray, window: int) -> np.ndarray:
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1]) >= window


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges into a sorted ``spans`` array."""
    window_spec = Window.partitionBy("doc_id", "version").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("is_apart", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("is_apart").over(window_spec))
        .groupBy("doc_id", "version", "span")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "bounds"
            )
        )
        .groupBy("doc_id", "version")
        .agg(F.sort_array(F.collect_list("bounds")).alias("spans"))
    )


def _remove_spans(
    spans: Column, slice_fn: Callable[[Column, Column, Column], Column]
) -> Column:
    """Concatenate the parts of the row's text that fall outside ``spans``."""

    def concat_gaps(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
        ends = F.array_append(spans["start"], F.length(data).cast("long"))
        parts = F.zip_with(starts, ends, lambda start, end: slice_fn(data, start, end))
        return F.array_join(parts.cast("array<string>"), "")

    return let(text_or_empty().cast("binary"), concat_gaps)


def _bytes_between(data: Column, start: Column, end: Column) -> Column:
    return F.substring(data, (start + 1).cast("int"), (end - start).cast("int"))


def _characters_between(data: Column, start: Column, end: Column) -> Column:
    def is_boundary(position: Column) -> Column:
        byte = _bytes_between(data, position, position + 1)
        return ~byte.between(F.lit(b"\x80"), F.lit(b"\xbf"))

    def find_nearest_boundary(position: Column, max_offset: int) -> Column:
        boundaries = F.filter(F.sequence(position, position + max_offset), is_boundary)
        return F.coalesce(F.get(boundaries, 0), position)

    return _bytes_between(
        data, find_nearest_boundary(start, 3), find_nearest_boundary(end, -3)
    )
