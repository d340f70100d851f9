"""Row selection: deduplication by key, mode per key and top-N ranking."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.functions.columns import alias_columns, sort_key


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Keep each key's first row by ``order`` and add ``aggregates`` over all of the key's rows.

    Null keys compare equal. This uses an aggregation rather than a window, so each task reduces a
    hot key to one candidate before the shuffle, and it also works on streaming DataFrames.
    """
    return _deduplicate_by_key(
        df, keys, partial(F.min_by, ord=sort_key(order)), aggregates
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Like :func:`first_per_key`, but keep each key's last row."""
    return _deduplicate_by_key(df, keys, partial(F.max_by, ord=sort_key(order)), {})


def mode_per_key(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each key's most frequent non-null ``column`` value, choosing the smallest on ties."""
    value_counts = df.where(F.col(column).isNotNull()).groupBy(*keys, column).count()
    return first_per_key(value_counts, keys, [-F.col("count"), column]).drop("count")


def rank_top_n(df: DataFrame, measure: str, tiebreaker: str, limit: int) -> DataFrame:
    """Return the top ``limit`` rows by ``measure`` with ``rank_no``; ties sort by ``tiebreaker``."""
    order = sort_key([F.col(measure).isNull(), -F.col(measure), tiebreaker])
    entries = df.select(order.alias("order"), F.struct(*df.columns).alias("row"))
    ranking = F.sort_array(F.collect_list(F.struct("order", "row")))
    return (
        entries.orderBy("order")
        .limit(limit)
        .agg(ranking.alias("ranking"))
        .select(F.posexplode("ranking.row").alias("index", "row"))
        .select("row.*", (F.col("index") + 1).alias("rank_no"))
    )


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    select_row: Callable[[Column], Column],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    selected_row = select_row(
        F.struct(*[name for name in df.columns if name not in keys])
    )
    columns = [name if name in keys else f"_chosen.{name}" for name in df.columns]
    grouped = df.groupBy(*keys).agg(
        selected_row.alias("_chosen"), *alias_columns(aggregates)
    )
    return grouped.select(*columns, *aggregates)
