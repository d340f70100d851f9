"""Tests for cleaning and feature engineering against hand-computed results."""

import logging
from datetime import date

import pytest

from freshet.cleaning import queries
from freshet.cleaning.datasets import read_daily_weather, read_environment
from freshet.cleaning.features import build_features
from freshet.cleaning.weather import aggregate_daily_weather
from freshet.sources.tables import read_table
from tests.rows import reading, record, report
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_tuples,
    write_tables,
)


def test_deduplication_keeps_first_report_and_logs_dropped_rows(
    spark, tmp_path, caplog
):
    reports = [
        report(7, meninggal="9", kabupaten=" HULU\t"),
        report(3, meninggal="2", tanggal_kejadian="05/01/2024"),
        report(1, meninggal="5", kejadian="Gempa"),
        report(4, tanggal_kejadian="2024-01-05"),
        report(5, tanggal_kejadian=None),
    ]
    with caplog.at_level(logging.INFO, "freshet"):
        events_df = queries.incident_clean(
            spark, write_tables(tmp_path, incident_reports=reports)
        )
    actual = collect_tuples(
        events_df.select("report_no", "tanggal", "korban_meninggal", "musim")
    )
    assert actual == [(3, date(2024, 1, 5), 2, "Hujan")]
    assert "2 without a date, 1 repeats" in caplog.text


def test_day_with_both_labels_produces_two_rows(spark, tmp_path):
    readings = [
        reading(suhu_celcius=99.0, curah_hujan_mm=-5.0, kondisi_cuaca="b"),
        reading(
            suhu_celcius=20.0, latitude=1.0004, provinsi="BARAT", kondisi_cuaca="a"
        ),
        reading(suhu_celcius=None, curah_hujan_mm=None, label_banjir=2),
        reading(label_banjir=None),
        reading(waktu_lokal="01/01/2024 03.00"),
    ]
    daily_df = read_daily_weather(
        spark, write_tables(tmp_path, weather_readings=readings)
    )
    assert_same_rows(
        daily_df.select(
            "label_banjir", "suhu_celcius", "curah_hujan_mm", "kondisi_cuaca"
        ),
        [(False, 35.0, 1.0, "a"), (True, None, 0.0, None)],
    )


@pytest.mark.parametrize("rare", [0, 24], ids=["few_conditions", "many_conditions"])
def test_condition_mode_uses_one_shuffle_regardless_of_cardinality(
    spark, tmp_path, rare
):
    conditions = ["É", "É", "z", "z", "Z", None, None, None, *map(str, range(rare))]
    readings = [reading(kondisi_cuaca=condition) for condition in conditions]
    daily_df = read_daily_weather(
        spark, write_tables(tmp_path, weather_readings=readings)
    )
    assert get_executed_plan(daily_df).count("Exchange") == 1
    assert collect_tuples(daily_df.select("kondisi_cuaca")) == [("z",)]


def test_lags_are_row_based_and_rolling_means_skip_nulls(spark, tmp_path):
    monthly_rainfall = [(1, 1.0), (2, None), (7, 3.0), (None, 5.0)]
    records = [
        record(-i, bulan=month, avg_rainfall=mm)
        for i, (month, mm) in enumerate(monthly_rainfall)
    ]
    features_df = queries.feature_set(
        spark, write_tables(tmp_path, environment_monthly=records)
    )
    assert_same_rows(
        features_df.select("bulan", "hujan_lag1", "rolling_avg_3", "risiko_index"),
        [
            (1, 0.0, 1.0, 7.775),
            (2, 1.0, 1.0, None),
            (7, 0.0, 2.0, 8.575),
            (None, 3.0, 4.0, 9.375),
        ],
    )


def test_one_hot_encoding_handles_column_name_collisions(spark, tmp_path):
    landcovers = ["built-up", "Built Up", "column", "r.t.h.", None]
    records = [
        record(i, landcover_class=landcover) for i, landcover in enumerate(landcovers)
    ]
    data_dir = write_tables(tmp_path, environment_monthly=records)
    features_df = build_features(read_environment(spark, data_dir)).orderBy("record_no")
    assert features_df.columns[-4:] == [
        "lc_column",
        "lc_built_up",
        "lc_column_",
        "lc_r.t.h.",
    ]
    flags = [row[-3:] for row in collect_tuples(features_df)]
    assert flags == [(1, 0, 0), (1, 0, 0), (0, 1, 0), (0, 0, 1), (0, 0, 0)]


def test_daily_weather_aggregation_is_lazy(spark, small_dir):
    readings_df = read_table(spark, small_dir, "weather_readings")
    assert aggregate_daily_weather(
        readings_df.where("assert_true(received_at IS NULL) IS NULL")
    ).columns
