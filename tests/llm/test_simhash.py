"""Tests for SimHash fingerprints, anchors and connected components against reference results."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from freshet.llm.anchors import (
    COVERING_RADIUS,
    CoveringCode,
    choose_num_blocks,
    find_near_duplicate_edges,
    build_covering_codes,
)
from freshet.llm.components import EDGE_SCHEMA, connected_components
from freshet.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.documents import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_tuples


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    bits = ["01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)]
    return int("".join(bits) or "0", 2)


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def groups_of(nodes, edges):
    groups = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = groups[left] | groups[right]
        groups |= dict.fromkeys(merged, merged)
    return groups


def find_pairs_within_distance(values, max_distance=4):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize("blocks", [None, 2])
def test_near_duplicate_groups_match_brute_force(spark, blocks):
    base_text = generate_text(1, 900)
    rows = (
        EDGE_CASE_DOCUMENTS
        + [(n, f"{base_text} {generate_text(n, n)}") for n in range(12)]
        + [(50, base_text.upper())]
    )
    rows += [(100 + n, generate_text(2, 30)) for n in range(15)] + [
        (None, generate_text(2, 30))
    ]
    fingerprints = [
        (doc_id, to_signed_int64(reference_simhash(text))) for doc_id, text in rows
    ]
    distinct = {value for _, value in fingerprints}
    groups = groups_of(distinct, find_pairs_within_distance(distinct))

    def get_min_doc_id(value):
        return min(
            (n for n, v in fingerprints if v in groups[value] and n is not None),
            default=None,
        )

    assert max(map(len, groups.values())) > 3
    expected = [
        (doc_id, value, get_min_doc_id(value)) for doc_id, value in fingerprints
    ]
    assert_same_rows(
        find_near_duplicate_groups(create_documents_df(spark, rows), blocks=blocks),
        expected,
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = generate_text(1, 2000)
    short_text = generate_text(2, 50)
    unique_rows = [
        (3, long_text),
        (5, short_text),
        (6, None),
        (None, generate_text(3, 50)),
    ]
    duplicates = [
        (4, f"{long_text} more"),
        (5, short_text),
        (None, short_text),
        (7, ""),
        (None, generate_text(3, 50)),
    ]
    assert_same_rows(
        drop_near_duplicates(create_documents_df(spark, duplicates + unique_rows)),
        with_conflicting_columns(unique_rows),
    )


@pytest.mark.parametrize("blocks", [2, 3])
def test_edges_preserve_connectivity_with_skewed_anchors(spark, blocks):
    rng = random.Random(blocks)

    def flip_bits(value, n_bits, positions=range(64)):
        return to_signed_int64(
            value ^ sum(1 << bit for bit in rng.sample(positions, n_bits))
        )

    centres = [rng.getrandbits(64) for _ in range(150)]
    values = {flip_bits(centre, n_bits) for centre in centres for n_bits in (0, 4, 5)}
    values |= {flip_bits(centres[0], 4, range(0, 64, 3)) for _ in range(200)}
    df = create_df(spark, zip(values), "fingerprint long")
    edges = collect_tuples(find_near_duplicate_edges(df, 4, blocks, tile_side=16))
    assert groups_of(values, edges) == groups_of(
        values, find_pairs_within_distance(values)
    )


def test_each_syndrome_has_a_distinct_coset_leader_within_covering_radius():
    coset_leaders = [masks[0] for masks in CoveringCode(0, 21, 1).flips_by_syndrome()]
    assert len(set(coset_leaders)) == 16
    assert max(mask.bit_count() for mask in coset_leaders) == COVERING_RADIUS


def test_large_corpora_use_covering_code_with_more_anchors():
    assert [choose_num_blocks(n, 4) for n in (0, 10**7, 10**8, 10**11)] == [3, 3, 2, 2]
    for code in build_covering_codes(4, 2) + build_covering_codes(4, 3):
        masks = code.flips_by_syndrome()
        assert code.copies == sum(map(len, masks)) / len(masks)


@pytest.mark.parametrize("distance", range(8))
def test_block_thresholds_cannot_all_be_exceeded(distance):
    assert (
        sum(code.threshold + 1 for code in build_covering_codes(distance, 3))
        == distance + 1
    )


def test_merges_components_across_tasks(spark):
    path = random.Random(0).sample(range(-20, 20), 24)
    edges = [
        *zip(path, path[1:]),
        *[(200, leaf) for leaf in range(100, 130)],
        (7000, 7000),
    ]
    components_df = connected_components(
        create_df(spark, edges + edges[:3], EDGE_SCHEMA), links_per_task=30
    )
    expected = [(node, min(path)) for node in path if node != min(path)]
    assert_same_rows(
        components_df, expected + [(node, 100) for node in (*range(101, 130), 200)]
    )
