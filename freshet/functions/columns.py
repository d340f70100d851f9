"""Small helpers for building lists of columns, sort keys and conditions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, object]) -> list[Column]:
    """Alias each column with its key. Plain Python values become literals."""
    return [
        (value if isinstance(value, Column) else F.lit(value)).alias(name)
        for name, value in columns.items()
    ]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND. The result is true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this can be pushed down to a scan."""
    return F.expr(
        " AND ".join(["true", *[f"`{column}` IS NOT NULL" for column in columns]])
    )


def nulls_last(column: str) -> list[Column]:
    """Return two ascending sort keys that order ``column`` nulls last, even inside a struct."""
    return [F.isnull(column), F.col(column)]


def sort_key(fields: Iterable[Column | str]) -> Column:
    """Build a composite sort key: a struct ordered by ``fields``, ascending with nulls first."""
    columns = [F.col(field) if isinstance(field, str) else field for field in fields]
    return F.struct(
        *[column.alias(f"part{index}") for index, column in enumerate(columns)]
    )


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator column that emits one row per mapping, with its keys as column names.

    Applied to conditional counts, this produces a fixed grid, including zeros, without a join.
    """
    return F.inline(F.array(*[F.struct(*alias_columns(row)) for row in rows]))


def pushdown_barrier(columns: Mapping[str, Column]) -> Column:
    """Project ``columns`` and block predicate pushdown, so later filters reuse the computed values.

    With a plain projection, Spark pushes a filter towards the scan and duplicates the expression
    in it. That is slower if the expression is expensive and there are more rows upstream.
    """
    return explode_rows([columns])
