"""Test the persisted warehouse across multiple loads and updates."""

import logging
import math
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from freshet.sources.store import Table
from freshet.warehouse import schema
from freshet.warehouse.dimensions import read_month_start_weather
from freshet.warehouse.incremental import WEATHER_HISTORY_SCHEMA, MonthlyWeatherLoads
from freshet.warehouse.integrity import check_referential_integrity
from freshet.warehouse.register import (
    import_register,
    merge_locations,
    resolve_weather_locations,
)
from freshet.warehouse.storage import Warehouse
from tests.rows import delivery, reading, record, report
from tests.support import assert_same_rows, create_df, collect_tuples

JANUARY = "20240131_0000"
FEBRUARY = "20240229_0000"
LOCATION_SCHEMA = "provinsi string, kabupaten string, kecamatan string"
SOURCES = {
    "incident_reports": [
        report(1, meninggal="2"),
        report(2, tanggal_kejadian="9/1/2024", meninggal="1"),
    ],
    "environment_monthly": [
        record(1),
        record(2, bulan=2),
        record(3, bulan=13),
        record(4, name_2="X"),
    ],
    "weather_readings": [reading(suhu_celcius=None, kondisi_cuaca="Terik")],
}


def collect_tables(warehouse):
    return {spec.name: set(warehouse.read(spec).collect()) for spec in schema.TABLES}


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_weather_lookup_for_facts_scans_only_month_start_files(spark, warehouse):
    dates_df = spark.range(60).select(
        F.date_add(F.lit("2024-01-01"), F.col("id").cast("int"))
    )
    warehouse.insert(schema.DIM_WEATHER, dates_df.toDF("tanggal"))
    scanned_df = spark.read.parquet(*read_month_start_weather(warehouse).inputFiles())
    assert_same_rows(
        scanned_df.select("tanggal"), [(date(2024, 1, 1),), (date(2024, 2, 1),)]
    )


def test_null_in_required_column_raises_error_with_column_name(spark, warehouse):
    facts_df = create_df(
        spark, [(20240101, 1), (20240101, None)], "id_waktu long, id_lokasi long"
    )
    with pytest.raises(PySparkException, match="required column id_lokasi is null"):
        warehouse.append_snapshot(schema.FACT_FLOOD, facts_df, JANUARY)
    assert warehouse.read(schema.FACT_FLOOD).isEmpty()


def test_referential_integrity_check_finds_orphans(spark, warehouse):
    required_columns = {"provinsi": F.lit("Barat"), "tanggal": F.lit(date(2024, 1, 1))}
    for spec, keys in (schema.DIM_LOCATION, [1, 2]), (
        schema.DIM_WEATHER,
        [1, 9, 9, None],
    ):
        warehouse.insert(
            spec,
            create_df(spark, zip(keys), "id_lokasi bigint").withColumns(
                required_columns
            ),
        )
    result_df = check_referential_integrity(warehouse).where(
        F.col("child_table") == "dim_weather"
    )
    assert collect_tuples(result_df) == [("dim_weather", "dim_location", 4, 1, 2, 1, 1)]


def test_merge_matches_normalized_names_and_preserves_register_rows(spark, warehouse):
    register_df = create_df(
        spark, [(40, "BARAT", "hulu "), (7, "BARAT", "hulu ")], "location_register"
    )
    import_register(warehouse, register_df)
    locations_df = create_df(
        spark, [("Barat", "Hulu", None), ("Barat", None, None)], LOCATION_SCHEMA
    )
    assert [
        merge_locations(warehouse, locations_df),
        merge_locations(warehouse, locations_df),
    ] == [1, 0]
    stored_df = warehouse.read(schema.DIM_LOCATION).orderBy("id_lokasi")
    actual = collect_tuples(stored_df.select("provinsi", "zona_risiko"))
    assert actual == [("BARAT", None), ("BARAT", None), ("Barat", "Sedang")]
    with pytest.raises(ValueError, match="already holds locations"):
        import_register(warehouse, register_df)


def test_weather_locations_fall_back_to_district_then_province(spark):
    register_rows = [
        (1, "A", "B", "C"),
        (5, "A", "B"),
        (2, "a", "b"),
        (3, "A"),
        (4, "nan"),
    ]
    locations = [
        ("a", "b", "c"),
        ("A", "B", "X"),
        ("A", "X", "C"),
        ("X", "B", "C"),
        (None, None, None),
    ]
    resolved_df = resolve_weather_locations(
        create_df(spark, locations, LOCATION_SCHEMA).withColumnRenamed(
            "kabupaten", "kota_kabupaten"
        ),
        create_df(spark, register_rows, "location_register"),
    )
    matches_df = resolved_df.select("id_lokasi", "match_level")
    assert_same_rows(matches_df, [(1, 1), (2, 2), (3, 3), (None, None), (None, None)])


def test_late_readings_insert_new_days_without_updating_existing_days(spark, tmp_path):
    late_fields = {"received_at": datetime(2024, 2, 3), "curah_hujan_mm": 50.0}
    readings = [
        reading(),
        reading(**late_fields),
        reading("2024-01-02 03:00:00", **late_fields),
    ]
    loader = MonthlyWeatherLoads(create_df(spark, readings, "weather_readings"))
    table = Table(spark, str(tmp_path), WEATHER_HISTORY_SCHEMA)
    assert [loader.load(month, table) for month in loader.months * 2] == [1, 1, 0, 0]
    assert_same_rows(
        table.read().select("tanggal", "curah_hujan_mm", "load_month"),
        [
            (date(2024, 1, 1), 1.0, date(2024, 1, 1)),
            (date(2024, 1, 2), 50.0, date(2024, 2, 1)),
        ],
    )
