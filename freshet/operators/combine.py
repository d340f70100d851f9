"""DataFrame helpers for skew-tolerant and null-safe joins, unions and literal rows."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    nulls_equal: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per join key.

    No broadcast is forced: Spark broadcasts ``lookup_df`` if its measured size is small, and
    otherwise splits the skewed partitions of ``df``. Skew join optimization requires both sides
    to come directly from a shuffle, which is not the case for a table just aggregated on the join
    key. The rebalance hint removes that existing partitioning.
    """
    lookup_df = lookup_df.hint("rebalance")
    if not nulls_equal:
        return df.join(lookup_df, list(on), how)
    return null_safe_join(df, lookup_df, on, how)


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left join on same-named columns using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in on}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def null_safe_anti_join(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose ``keys`` are not in ``existing_df``, using null-safe equality."""
    return null_safe_join(df, existing_df.select(*keys), keys, "left_anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def constant_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small, possibly empty DataFrame from a literal in the query plan.

    Unlike with ``createDataFrame``, Spark knows how small the result is and needs no Python worker
    to read it.
    """
    row_type = StructType.fromDDL(schema)
    as_json = json.dumps([dict(zip(row_type.names, row, strict=True)) for row in rows])
    return spark.sql("SELECT 1").select(
        F.inline(F.from_json(F.lit(as_json), ArrayType(row_type)))
    )
