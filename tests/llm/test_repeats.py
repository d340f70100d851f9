"""Tests for the run-length index and substring deduplication against brute force."""

import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from freshet.llm.repeats import find_repeats, remove_repeats
from freshet.llm.run_length_index import RunLengthIndex, build_suffix_array
from tests.llm.documents import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples

REPETITIVE_CHUNKS = st.lists(
    st.sampled_from([b"\0", b"a", b"b", b"\xff", b"ab" * 9, b"\0" * 11])
)


def reference_remove_repeats(rows, window_size=50):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for pos in range(len(data) - window_size + 1):
            min_doc_ids.setdefault(data[pos : pos + window_size], doc_id)
    for doc_id, data in texts:
        repeat_mask = bytearray(len(data))
        for pos in range(len(data) - window_size + 1):
            if (
                doc_id is not None
                and min_doc_ids[data[pos : pos + window_size]] < doc_id
            ):
                repeat_mask[pos : pos + window_size] = b"\1" * window_size
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", repeat_mask)
        ]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_repeat in zip(data, repeat_mask) if not is_repeat
        )


@settings(deadline=None, database=None)
@given(REPETITIVE_CHUNKS.map(b"".join))
def test_matching_statistics_point_to_lexicographic_predecessor(text):
    suffix_array = sorted(range(len(text) + 1), key=lambda pos: text[pos:])
    assert build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == suffix_array
    sources, lengths = RunLengthIndex(
        np.frombuffer(text, np.uint8)
    ).matching_statistics(20)
    for prev_pos, pos in zip(suffix_array, suffix_array[1:]):
        prefix_length = len(os.path.commonprefix([text[prev_pos:], text[pos:]]))
        assert (sources[pos], lengths[pos]) == (prev_pos, min(prefix_length, 20))


def test_repeated_text_adds_few_runs():
    text = np.frombuffer(generate_text(0, 300).encode(), np.uint8)
    assert RunLengthIndex(np.tile(text, 20)).n_runs < RunLengthIndex(text).n_runs + 10


@pytest.mark.parametrize(
    "index_bytes", [1 << 18, 600], ids=["whole_homes", "split_homes"]
)
def test_repeat_removal_matches_brute_force(spark, index_bytes):
    rng = random.Random(0)
    source = generate_text(1, 2000)
    frequent_passage = generate_text(2, 60)

    def join_random_excerpts(seed):
        starts = [rng.randrange(len(source)) for _ in range(4)]
        return generate_text(seed, 3).join(
            source[pos : pos + rng.randint(35, 120)] for pos in starts
        )

    rows = (
        EDGE_CASE_DOCUMENTS
        + [(n, join_random_excerpts(n)) for n in range(60)]
        + [(60, source), (None, source)]
    )
    rows += [
        (
            100 + n,
            f"{generate_text(n % 7, 9)} {frequent_passage} {generate_text(n % 5, 9)}",
        )
        for n in range(45)
    ]
    rows += [(200, "x" * 49), (201, "x" * 50), (202, "x" * 49), (203, "y" + "x" * 50)]
    rows += [
        (950, generate_text(910, 70_000)[5:90_000]),
        (951, "a" * 40_000),
        (952, generate_text(907, 90)),
    ]
    actual_df = find_repeats(create_documents_df(spark, rows), index_bytes=index_bytes)
    assert_same_rows(collect_tuples(actual_df), reference_remove_repeats(rows))


def test_repeat_removal_preserves_valid_utf8_and_other_columns(spark):
    shared = "0123456789" * 6
    unchanged = [(1, f"é{shared}è"), (4, None), (5, "abc" * 100), (None, shared)]
    rows = [*unchanged, (2, f"<©{shared}ê>"), (3, shared), (3, shared)]
    expected = [*unchanged, (2, "<>"), (3, ""), (3, "")]
    assert_same_rows(
        remove_repeats(create_documents_df(spark, rows)),
        with_conflicting_columns(expected),
    )


def test_rejects_window_below_minimum_size(spark):
    with pytest.raises(ValueError, match="at least 16"):
        find_repeats(create_documents_df(spark, []), min_bytes=8)
