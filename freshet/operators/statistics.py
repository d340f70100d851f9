"""Exact statistics for groups of any size."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.functions.columns import alias_columns
from freshet.operators.combine import (
    null_safe_anti_join,
    constant_rows,
    null_safe_join,
    union_all,
)
from freshet.operators.ordered import OrderedGroups, min_block_rows
from freshet.operators.picking import mode_per_key
from freshet.sources.workspace import materialize


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles of non-null values, one column per probability.

    Spark's ``percentile`` holds all of a group's distinct values in one task's memory. This
    function counts and ranks them across tasks instead.
    """
    values = df.where(F.col(column).isNotNull()).select(*keys, column)
    value_counts = values.groupBy(*keys, column).count()
    ranked = OrderedGroups(values, keys, [column]).running_totals(
        value_counts, {"seen": F.col("count")}
    )

    def quantile(probability: float) -> Column:
        position = (F.col("seen_total") - 1) * probability
        lower = F.min(F.when(F.col("seen") > F.floor(position), F.col(column)))
        upper = F.min(F.when(F.col("seen") > F.ceil(position), F.col(column)))
        return lower + (upper - lower) * F.min(position - F.floor(position))

    return ranked.groupBy(*keys).agg(
        *alias_columns({name: quantile(p) for name, p in probabilities.items()})
    )


def medians_and_mode(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], category: str
) -> DataFrame:
    """Compute the ``records`` count, exact measure medians and ``category`` mode for each key.

    The built-in aggregates need one shuffle but keep a group's values in memory, so they are used
    only for the groups that are known to be small.
    """
    record_count = F.count("*").alias("records")
    medians = [F.median(measure).alias(measure) for measure in measures]
    builtin_aggs = [
        record_count,
        *medians,
        F.mode(category, deterministic=True).alias(category),
    ]
    group_sizes = df.groupBy(*keys).agg(record_count)
    large_groups = group_sizes.where(F.col("records") > min_block_rows(df.sparkSession))
    if large_groups.isEmpty():
        return df.groupBy(*keys).agg(*builtin_aggs)

    df = df.select(*keys, *measures, category)
    large_groups = materialize(large_groups)
    small_group_stats = (
        null_safe_anti_join(df, large_groups, keys).groupBy(*keys).agg(*builtin_aggs)
    )
    large_group_rows = materialize(
        null_safe_join(df, large_groups.select(*keys), keys, "left_semi")
    )
    partial_stats = [
        large_groups,
        _ranked_medians(large_group_rows, keys, measures),
        mode_per_key(large_group_rows, keys, category),
    ]
    merge_aggs = {name: F.max(name) for name in ("records", *measures, category)}
    return small_group_stats.unionByName(
        union_all(partial_stats).groupBy(*keys).agg(*alias_columns(merge_aggs))
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of columns in a single pass.

    Each pair uses the rows where both values are present; ``pairs`` counts them. The coefficient
    is null when either column is constant on those rows.
    """
    column_pairs = list(combinations_with_replacement(columns, 2))
    value_pairs = F.array(
        *[F.expr(f"struct(`{a}` AS x, `{b}` AS y)") for a, b in column_pairs]
    )
    complete_pairs = (
        df.select(F.posexplode(value_pairs).alias("cell", "xy"))
        .select("cell", "xy.*")
        .dropna()
    )
    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pearson = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    correlations = complete_pairs.groupBy("cell").agg(
        F.count("*").alias("pairs"), F.when(has_variance, pearson).alias("correlation")
    )
    grid = constant_rows(
        df.sparkSession,
        [
            (cell, *pair)
            for cell, (a, b) in enumerate(column_pairs)
            for pair in sorted({(a, b), (b, a)})
        ],
        "cell int, feature_a string, feature_b string",
    )
    return grid.join(correlations, "cell", "left").fillna({"pairs": 0}).drop("cell")


def _ranked_medians(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return one row per key and measure, with the median in that measure's column."""
    values = df.unpivot(list(keys), list(measures), "measure", "value")
    medians = exact_quantiles(values, [*keys, "measure"], "value", {"median": 0.5})
    median_columns = {
        name: F.when(F.col("measure") == name, F.col("median")) for name in measures
    }
    return medians.select(*keys, *alias_columns(median_columns))
