"""Tests for row selection, joins, statistics and sampling against plain Python results."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from freshet.functions.columns import nulls_last
from freshet.operators import sampling
from freshet.operators.combine import null_safe_anti_join, constant_rows, lookup_join
from freshet.operators.picking import mode_per_key, first_per_key, rank_top_n
from freshet.operators.statistics import correlation_matrix, exact_quantiles
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    create_df,
    settings,
    collect_tuples,
)

CLASS_SIZES = {"big": 1003, "small": 13, "pair": 2}


@pytest.fixture(scope="module")
def examples(spark):
    labels = [name for name, size in CLASS_SIZES.items() for _ in range(size)]
    return create_df(spark, enumerate(labels), "id bigint, label string")


def test_first_per_key_keeps_entire_row_and_groups_null_keys(spark):
    df = create_df(
        spark,
        [(None, 2, "x"), (None, 1, None), (None, None, "y")],
        "k int, n int, v string",
    )
    deduplicated_df = first_per_key(df, ["k"], nulls_last("n"), rivals=F.count("*"))
    assert collect_tuples(deduplicated_df) == [(None, 1, None, 3)]


def test_mode_per_key_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    df = create_df(
        spark,
        [(1, value) for value in ["b", "b", "a", "a", None, None, None]],
        "k int, v string",
    )
    assert collect_tuples(mode_per_key(df, ["k"], "v")) == [(1, "a")]


def test_rank_top_n_breaks_ties_by_name(spark):
    df = create_df(
        spark, [("b", 5), ("d", None), ("c", 9), ("a", 5)], "name string, n int"
    )
    assert collect_tuples(rank_top_n(df, "n", "name", 3)) == [
        ("c", 9, 1),
        ("a", 5, 2),
        ("b", 5, 3),
    ]


def test_null_safe_anti_join_matches_null_keys(spark):
    existing_df = create_df(spark, [("a", None), ("a", None)], "x string, y string")
    incoming_df = create_df(
        spark, [("a", None), (None, "a"), ("a", "")], "x string, y string"
    )
    assert_same_rows(
        null_safe_anti_join(incoming_df, existing_df, ["x", "y"]),
        [(None, "a"), ("a", "")],
    )


def test_lookup_join_uses_skew_join_when_too_large_to_broadcast(spark):
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(0, 90_000, 1, 8).select(
        skewed_key.alias("key"), F.md5(F.expr("string(id)"))
    )
    lookup_df = spark.range(90_000).groupBy((F.col("id") % 50_000).alias("key")).count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_executed_plan(lookup_join(df, lookup_df, ["key"]))


def test_constant_rows_preserves_values_exactly(spark):
    rows = [('é "x"\n', 0.1 + 0.2, 2**62), (None, None, None)]
    assert (
        collect_tuples(constant_rows(spark, rows, "a string, b double, c bigint"))
        == rows
    )


def test_exact_quantiles_match_numpy(spark, tiny_blocks):
    rng = random.Random(5)
    groups = {
        "spread": [rng.random() for _ in range(500)],
        "tied": [0.0] * 300 + [1.0, 2.0] * 101,
        None: [4.0],
    }
    records = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ]
    probabilities = {"min": 0.0, "q1": 0.25, "q3": 0.75, "max": 1.0}
    actual = exact_quantiles(
        create_df(spark, records, "k string, v double"), ["k"], "v", probabilities
    )
    expected = [
        (key, *np.quantile(values, list(probabilities.values())).tolist())
        for key, values in groups.items()
    ]
    assert_same_rows(actual, expected)


def test_correlation_is_pairwise_and_null_for_constant_column(spark):
    records = [(1.0, 2.0, 0.1), (2.0, 1.0, 0.1), (4.0, 5.0, 0.1), (9.0, None, 0.1)]
    df = create_df(spark, records, "a double, b double, flat double").repartition(3)
    matrix = {
        (a, b): stats
        for a, b, *stats in collect_tuples(correlation_matrix(df, df.columns))
    }
    expected = np.corrcoef([1, 2, 4], [2, 1, 5])[0, 1]
    assert matrix["a", "b"] == matrix["b", "a"] == [3, pytest.approx(expected)]
    assert matrix["a", "flat"] == matrix["flat", "flat"] == [4, None]
    assert len(matrix) == 9


def test_stratified_split_is_exact_in_every_class(examples):
    split_df = sampling.stratified_split(examples, ["id"], "label", 0.15, 0.18)
    sizes = Counter(collect_tuples(split_df.select("label", "split")))
    for label, size in CLASS_SIZES.items():
        assert sizes[label, "test"] == round(0.15 * size)
        assert sizes[label, "validation"] == round(0.18 * (size - sizes[label, "test"]))
    assert sizes.total() == sum(CLASS_SIZES.values())


def test_split_is_random_but_independent_of_partitioning_and_block_size(
    request, examples
):
    baseline = collect_tuples(sampling.stratified_split(examples, ["id"], "label"))
    request.getfixturevalue("tiny_blocks")
    reordered_df = examples.orderBy(F.desc("id")).repartition(7)
    assert_same_rows(sampling.stratified_split(reordered_df, ["id"], "label"), baseline)
    assert (
        430
        < np.mean([row_id for row_id, _, split in baseline if split == "test"])
        < 590
    )
    assert set(
        collect_tuples(sampling.stratified_split(examples, ["id"], "label", seed=1))
    ) != set(baseline)


def test_fold_sizes_differ_by_at_most_one_in_every_class(examples, tiny_blocks):
    sizes = Counter(
        collect_tuples(
            sampling.assign_stratified_folds(examples, ["id"], "label").select(
                "label", "fold"
            )
        )
    )
    for label, size in CLASS_SIZES.items():
        fold_sizes = [sizes[label, fold] for fold in range(5)]
        assert sum(fold_sizes) == size and max(fold_sizes) - min(fold_sizes) <= 1


def test_stable_split_is_unaffected_by_new_rows_and_avoids_shuffle(examples):
    full_df = sampling.stable_split(examples, ["id"])
    subset_df = sampling.stable_split(examples.where("id < 300"), ["id"])
    assert set(collect_tuples(subset_df)) <= set(collect_tuples(full_df))
    assert full_df.where("split = 'test'").count() == pytest.approx(
        0.2 * 1018, abs=2 * 1018**0.5
    )
    assert "Exchange" not in get_executed_plan(full_df)


def test_sample_fixed_size_returns_requested_size_and_is_deterministic(examples):
    sample = collect_tuples(sampling.sample_fixed_size(examples, ["id"], 100))
    assert len(set(sample)) == 100
    assert_same_rows(
        sampling.sample_fixed_size(examples.repartition(5), ["id"], 100), sample
    )
    assert sampling.sample_fixed_size(examples, ["id"], 5000).count() == 1018
