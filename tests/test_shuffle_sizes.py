"""Test that rows that cannot affect a result are not shuffled. All data is synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from freshet.models.examples import Examples
from freshet.models.training import hold_out
from freshet.operators import sampling
from freshet.operators.ordered import BLOCK_ROWS_SETTING
from freshet.streaming.rain_warnings import RainWarningStream
from freshet.streaming.tables import UpsertTable
from freshet.warehouse import schema
from tests.rows import delivery, reading, record, report
from tests.support import create_df, settings, shuffled_rows, collect_tuples

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_rain_below_warning_threshold_is_shuffled_only_for_storage(spark, tmp_path):
    timestamps = [f"2024-01-01 03:{n // 60:02d}:{n % 60:02d}" for n in range(1000)]
    light_rain = [
        reading(ts, kelurahan_desa="Kering", curah_hujan_mm=0.01) for ts in timestamps
    ]
    heavy_rain = [
        reading(kelurahan_desa=name, curah_hujan_mm=30.0)
        for name in ("BASAH", " basah")
    ]
    job = RainWarningStream(spark, str(tmp_path))
    with shuffled_rows(spark) as shuffle_sizes:
        job.store(
            job.changes(create_df(spark, light_rain + heavy_rain, "weather_readings")),
            0,
        )
    assert sum(size >= len(light_rain) for size in shuffle_sizes) == 1
    assert collect_tuples(job.result().select("kelurahan_desa", "rain_mm")) == [
        ("Basah", 60.0)
    ]


def test_upsert_table_read_deduplicates_only_updated_keys(spark, tmp_path, monkeypatch):
    table = UpsertTable(spark, str(tmp_path), "id double, value int", ["id"], F.lit(0))
    table.upsert(spark.range(500).selectExpr("double(id)", "1 AS value"), 0)
    table.upsert(create_df(spark, [(-0.0, 2), (7.0, 2)], "id double, value int"), 1)
    dedup_inputs, get_latest = [], table._newest
    monkeypatch.setattr(
        table, "_newest", lambda df: dedup_inputs.append(df) or get_latest(df)
    )
    assert sorted(collect_tuples(table.read())) == [
        (n, 2 if n in (0, 7) else 1) for n in range(500)
    ]
    assert [df.count() for df in dedup_inputs] == [4]


@pytest.mark.parametrize("shares", [(0.15, 0.18), (0.2, 0.0), (0.0, 1.0)])
def test_hold_out_shuffles_only_rows_near_split_boundaries(spark, monkeypatch, shares):
    df = spark.range(9000, numPartitions=2).selectExpr(
        "nullif(id div 3, 7) AS id",
        "CASE WHEN id = 0 THEN 'lone' WHEN id % 10 > 0 THEN string(id % 10 < 3) END AS label",
    )
    examples = Examples(df, (), "label", ("id",))
    full_sort_result = Counter(collect_tuples(hold_out(examples, *shares).rows))
    monkeypatch.setattr(sampling, "_BAND_BITS", 6, raising=False)
    with settings(spark, {BLOCK_ROWS_SETTING: "64"}), shuffled_rows(
        spark
    ) as shuffle_sizes:
        split = hold_out(examples, *shares)
    assert Counter(collect_tuples(split.rows)) == full_sort_result
    assert 0 < max(shuffle_sizes) < 600
