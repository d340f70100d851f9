"""Tests for graph-based approximate nearest neighbour search against exact search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from freshet.llm.neighbours import build_index, search_index
from freshet.llm.pruned_graph import GraphOptions, PrunedGraph
from tests.support import assert_same_rows, create_df, collect_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def exact_neighbours(vectors, query_ids, k=5):
    """Map each exact top-k (query, neighbour) pair to its cosine similarity. IDs are row indices."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest = {}
    for query in query_ids:
        similarities = (unit_vectors * unit_vectors[query]).sum(axis=1)
        ranking = [
            n for n in np.argsort(-similarities, kind="stable")[: k + 1] if n != query
        ]
        nearest |= {(query, n): similarities[n] for n in ranking[:k]}
    return nearest


def test_recall_is_high_with_a_third_of_vectors_in_one_cluster(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 32))
    vectors[::6] = vectors[0]
    vectors[3::6] = vectors[0] + 0.01 * vectors[3::6]
    df = create_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    index = build_index(df, shard_rows=1500)
    actual = collect_tuples(
        search_index(index, df.where("vec_id % 20 = 0"), 5, block_queries=100)
    )

    exact = exact_neighbours(vectors, range(0, 3000, 20))
    hits = {(query, n): score for query, _, n, score in actual if (query, n) in exact}
    assert len(actual) == len(exact) and len(hits) >= 0.95 * len(exact)
    assert hits == pytest.approx({pair: exact[pair] for pair in hits}, abs=1e-12)
    assert sorted(row[1:3] for row in actual if row[0] == 60) == list(
        enumerate(range(0, 30, 6), 1)
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1e300]), (3, [0.0, 1e-300])]
    valid += [(4, [-2.0, 0.0]), (4, [5.0, 0.0]), (5, [1.0, 0.0, 0.0])]
    invalid = [None, [], [0.0, 0.0], [None, 1.0], [math.nan, 1.0], [math.inf, 1.0]]
    df = create_df(
        spark, [*valid, *enumerate(invalid, 6), (None, [1.0, 0.0])], VECTOR_SCHEMA
    )
    df = df.withColumns({name: F.lit("x") for name in ("shard", "score", "dimensions")})
    actual_df = search_index(build_index(df), df.where("NOT vec_id BETWEEN 2 AND 4"), 5)
    assert_same_rows(actual_df, [(1, 1, 2, 0.0), (1, 2, 3, 0.0), (1, 3, 4, -1.0)])


def test_relaxed_pruning_keeps_more_edges_than_strict_pruning():
    angles = np.linspace(0, 2 * np.pi, 200, endpoint=False)
    circle = np.stack([np.cos(angles), np.sin(angles)], axis=1).astype(np.float32)
    strict, relaxed = (
        PrunedGraph.build(circle, GraphOptions(16, 32, alpha)) for alpha in (1.0, 1.5)
    )
    assert (strict.edges >= 0).sum() < (relaxed.edges >= 0).sum()
    assert strict.nearest(circle, 4)[:, 0].tolist() == list(range(200))
