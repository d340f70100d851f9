"""Tests that large fits are partitioned and scheduled to bound task and driver memory use."""

from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import ExitStack

import pytest
from pyspark import SparkContext

from freshet.models.capacity import room_for
from freshet.models.classifiers import AnomalyBooster, RiskForest, SequenceRegression


@pytest.mark.parametrize("rows, partitions", [(100, 2), (480_000, 8), (4_800_000, 24)])
def test_booster_partition_count_scales_beyond_eight(rows, partitions):
    assert AnomalyBooster.partitions_for(rows) == partitions


def test_fits_that_saturate_all_cores_run_sequentially(spark):
    num_rows = 400_000 * spark.sparkContext.defaultParallelism

    def fit():
        with room_for(spark, num_rows):
            return True

    with ThreadPoolExecutor() as pool:
        with room_for(spark, num_rows):
            second_fit = pool.submit(fit)
            assert not wait([second_fit], timeout=0.5).done
        assert second_fit.result(timeout=30)


@pytest.mark.parametrize(
    "fits, rows, tasks",
    [(1, 450_000, 8), (2, 450_000, 8), (12, 450_000, 2), (12, 2_900_000, 6)],
)
def test_concurrent_forests_use_fewer_tasks_of_bounded_size(
    spark, monkeypatch, fits, rows, tasks
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 8)
    with ExitStack() as stack:
        for _ in range(fits):
            stack.enter_context(room_for(spark, 1))
        assert RiskForest._binned_tasks(spark, rows, partitions=8) == tasks


@pytest.mark.parametrize("rows", [800_000, 800_001, 3_700_000, 22_000_000, 10**9])
def test_sequence_model_limits_rows_per_partition(rows):
    assert rows / SequenceRegression.partitions_for(rows) <= 100_000
