"""Window functions over groups split into blocks must match standard Spark windows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from freshet.operators.ordered import BLOCK_ROWS_SETTING, OrderedGroups
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    create_df,
    settings,
    collect_tuples,
)

KEYS = ["left", "right"]


def reference_window():
    return Window.partitionBy(*KEYS).orderBy("step")


@pytest.fixture(scope="module")
def rows(spark):
    """Return many small groups and two skewed groups that differ only in which key is null."""
    rng = random.Random(3)
    keys = (
        [("hot", None)] * 400
        + [(None, "hot")] * 97
        + [(f"k{n % 20}", "x") for n in range(100)]
    )
    steps = rng.sample(range(1000), len(keys))
    records = [
        (
            *key,
            step,
            rng.randrange(9),
            step if 100 < step < 150 or step % 331 == 0 else None,
        )
        for key, step in zip(keys, steps)
    ]
    return create_df(
        spark, records, "left string, right string, step int, amount int, rare int"
    )


@pytest.fixture
def groups(rows, tiny_blocks):
    ordered_groups = OrderedGroups(rows, KEYS, ["step"])
    assert ordered_groups.is_split
    return ordered_groups


def test_small_groups_are_not_split(rows, tiny_blocks):
    assert not OrderedGroups(rows.where("right = 'x'"), KEYS, ["step"]).is_split


def test_window_partition_size_is_bounded_for_skewed_groups(rows, groups):
    def build_size_column(window):
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {"size": F.count("*").over(full_frame)}

    (max_size,) = (
        groups.with_neighbours(rows, build_size_column, back=13)
        .agg(F.max("size"))
        .first()
    )
    assert max_size <= 32 + 13


def test_running_totals(rows, groups):
    expected_df = rows.select(
        "*",
        F.sum("amount").over(reference_window()),
        F.sum("amount").over(Window.partitionBy(*KEYS)),
    )
    assert_same_rows(
        groups.running_totals(rows, {"sum": F.col("amount")}),
        collect_tuples(expected_df),
    )


def test_running_totals_without_keys(rows, tiny_blocks):
    numbered_df = OrderedGroups(rows, [], [-F.col("step")]).running_totals(
        rows, {"n": F.lit(1)}
    )
    steps = sorted((row.step for row in rows.collect()), reverse=True)
    assert_same_rows(numbered_df.select("n", "step"), enumerate(steps, start=1))


def test_fill_forward_propagates_across_all_null_blocks(rows, groups):
    expected_df = rows.withColumn(
        "rare", F.last("rare", ignorenulls=True).over(reference_window())
    )
    assert_same_rows(groups.fill_forward(rows, ["rare"]), collect_tuples(expected_df))


def test_neighbours_include_preceding_and_following_rows(rows, groups):
    def build_columns(window):
        return {
            "earlier": F.collect_list("step").over(window.rowsBetween(-32, 0)),
            "later": F.lead("step", 2).over(window),
        }

    actual_df = groups.with_neighbours(rows, build_columns, back=32, ahead=2)
    assert_same_rows(
        actual_df, collect_tuples(rows.withColumns(build_columns(reference_window())))
    )


def test_neighbours_are_exact_with_sparsely_sampled_block_boundaries(spark):
    def build_columns(window):
        return {
            "earlier": F.lag("id", 32).over(window),
            "later": F.lead("id", 5).over(window),
        }

    df = spark.range(20_000).selectExpr(
        "id",
        "if(id % 3 = 0, NULL, id % 7) AS left",
        "'x' AS right",
        "timestamp_micros(id * 7919 % 20011) AS step",
    )
    with settings(spark, {BLOCK_ROWS_SETTING: "1500"}):
        groups = OrderedGroups(df, KEYS, ["step"])
    assert groups.is_split
    actual_df = groups.with_neighbours(df, build_columns, back=32, ahead=5)
    assert_same_rows(
        actual_df, collect_tuples(df.withColumns(build_columns(reference_window())))
    )


def test_with_neighbours_uses_one_shuffle(rows, groups):
    lagged_df = groups.with_neighbours(
        rows, lambda window: {"lag": F.lag("step").over(window)}, 1
    )
    assert get_executed_plan(lagged_df).count("Exchange") == 1


def test_rejects_lookback_larger_than_block_size(rows, groups):
    with pytest.raises(ValueError, match="at most 32 rows"):
        groups.with_neighbours(rows, lambda window: {}, back=33)
