"""Allocation of cluster memory and cores across concurrent model fits."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Condition

from pyspark.sql import SparkSession

# A cached example takes up to a kilobyte.
ROWS_PER_CORE = 500_000

_capacity_changed = Condition()
_rows_in_use: list[int] = []


@contextmanager
def room_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Reserve capacity for a fit that caches ``rows`` examples, blocking until it is available.

    Capacity is shared by all fits in this application, and a fit that needs the whole cluster runs
    alone. This affects only scheduling, never the fitted model.
    """
    capacity = spark.sparkContext.defaultParallelism * ROWS_PER_CORE
    with _capacity_changed:
        _capacity_changed.wait_for(
            lambda: not _rows_in_use or sum(_rows_in_use) + rows <= capacity
        )
        _rows_in_use.append(rows)
    try:
        yield
    finally:
        with _capacity_changed:
            _rows_in_use.remove(rows)
            _capacity_changed.notify_all()


def cores_per_fit(spark: SparkSession) -> int:
    """Return the cores one running fit may use: twice its fair share, as others are idle at times."""
    total_cores = spark.sparkContext.defaultParallelism
    with _capacity_changed:
        return min(total_cores, 2 * math.ceil(total_cores / max(len(_rows_in_use), 1)))
