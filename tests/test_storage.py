"""Test tables, snapshots and the workspace on shared storage."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from freshet.session import map_concurrently
from freshet.sources.snapshots import Snapshots
from freshet.sources.store import OutputNotFoundError, Revisions, Table
from freshet.sources.workspace import materialize, shared_folder
from tests.support import assert_same_rows, collect_tuples


def test_partition_overwrite_does_not_affect_existing_readers(spark, tmp_path):
    table = Table(spark, str(tmp_path / "with space"))
    assert table.write(spark.range(2), "a") == 2
    table.write(spark.range(5, 6), "b")
    original_df = table.read()
    table.write(spark.range(9, 10), "a")
    assert_same_rows(table.read(), [(9,), (5,)])
    assert_same_rows(original_df, [(0,), (1,), (5,)])


def test_uncommitted_write_is_not_visible(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint")
    table.write(spark.range(1), "a")
    for partition in ("a", "b"):
        revisions = Revisions(spark, f"{tmp_path}/{partition}")
        with pytest.raises(InterruptedError), revisions.publish() as revision_dir:
            spark.range(7).write.parquet(revision_dir)
            raise InterruptedError
    assert table.parts() == ["a"]
    assert collect_tuples(table.read()) == [(0,)]


def test_unwritten_table_reads_as_empty_only_with_explicit_schema(spark, tmp_path):
    assert Table(spark, str(tmp_path), "id bigint").read().isEmpty()
    with pytest.raises(OutputNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_default_read_scans_only_latest_snapshot_by_timestamp(spark, tmp_path):
    Snapshots(spark, str(tmp_path)).publish("weather", spark.range(1), "20250101_0000")
    Snapshots(spark, str(tmp_path)).publish("weather", spark.range(3), "20240101_0000")
    snapshots = Snapshots(spark, str(tmp_path))
    latest_df = snapshots.read("weather")
    assert latest_df.count() == 1
    assert all("20250101_0000" in path for path in latest_df.inputFiles())
    assert snapshots.read("weather", "20240101_0000").count() == 3


def test_missing_snapshot_and_malformed_timestamp_raise_descriptive_errors(
    spark, tmp_path
):
    snapshots = Snapshots(spark, str(tmp_path))
    with pytest.raises(OutputNotFoundError, match="no snapshot of 'features'"):
        snapshots.read("features")
    with pytest.raises(ValueError, match="yyyyMMdd_HHmm"):
        snapshots.publish("features", spark.range(1), "../today")


def test_materialize_evaluates_once_and_writes_to_shared_folder(spark):
    df = materialize(spark.range(3).select(F.expr("uuid()").alias("drawn")))
    assert_same_rows(df, collect_tuples(df))
    assert all(Path(shared_folder(spark)).name in path for path in df.inputFiles())


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda size: 1 / size, [1, 0])
