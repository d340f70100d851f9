"""Warehouse jobs over a directory of Parquet sources. Each job creates its own warehouse."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.cleaning.datasets import (
    Datasets,
    read_daily_weather,
    read_environment,
    read_incidents,
    read_valid_readings,
    read_weather_sites,
)
from freshet.cleaning.environment import TERRAIN_MEASURES
from freshet.cleaning.features import RAIN_FEATURES
from freshet.cleaning.incidents import IMPACT_COLUMNS
from freshet.operators.combine import union_all
from freshet.session import map_concurrently, run_concurrently
from freshet.sources.extract import WEATHER, SourceFolder
from freshet.sources.snapshots import new_snapshot_timestamp
from freshet.sources.store import Table
from freshet.sources.tables import read_table
from freshet.sources.workspace import materialize, run_folder
from freshet.warehouse import dimensions, register, schema
from freshet.warehouse.incremental import WEATHER_HISTORY_SCHEMA, MonthlyWeatherLoads
from freshet.warehouse.integrity import check_referential_integrity
from freshet.warehouse.schema import LOCATION_KEY, WEATHER_MEASURES, TableSpec
from freshet.warehouse.storage import Warehouse


def read_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flood event and weather locations without running the daily aggregation."""
    sites = read_weather_sites(spark, data_dir)
    return dimensions.extract_locations(read_incidents(spark, data_dir), sites)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the date dimension: every date in the cleaned sources."""
    warehouse = _create_warehouse(spark)
    dimensions.load_dates(
        warehouse,
        read_incidents(spark, data_dir),
        read_environment(spark, data_dir),
        read_valid_readings(spark, data_dir),
    )
    return warehouse.read(schema.DIM_DATE).drop("created_at")


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the location dimension, with coordinates and island groups."""
    warehouse = _create_warehouse_with_locations(
        spark, data_dir, read_weather_sites(spark, data_dir)
    )
    return warehouse.read(schema.DIM_LOCATION).drop("created_at")


def dim_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the weather dimension: one village's daily record per location and date."""
    daily_weather = materialize(read_daily_weather(spark, data_dir))
    warehouse = _create_warehouse_with_locations(spark, data_dir, daily_weather)
    dimensions.load_weather(warehouse, daily_weather)
    dim_df = dimensions.with_location_names(
        warehouse, warehouse.read(schema.DIM_WEATHER)
    )
    return dim_df.select(
        "id_cuaca", "tanggal", *LOCATION_KEY, *WEATHER_MEASURES, "kondisi_cuaca"
    )


def dim_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the environment dimension: one terrain profile per district."""
    warehouse = _create_warehouse_with_locations(
        spark, data_dir, read_weather_sites(spark, data_dir)
    )
    dimensions.load_environment(warehouse, read_environment(spark, data_dir))
    dim_df = dimensions.with_location_names(
        warehouse, warehouse.read(schema.DIM_ENVIRONMENT)
    )
    return dim_df.select(
        "id_lingkungan",
        *LOCATION_KEY,
        "profile_kecamatan",
        *TERRAIN_MEASURES,
        "landcover_class"
    )


def environment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sub-district's exact median terrain measures and most frequent land cover."""
    return dimensions.build_terrain_profiles(read_environment(spark, data_dir))


def district_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the representative location and candidate count for each district name."""
    districts = dimensions.select_district_locations(
        read_locations(spark, data_dir).select(*LOCATION_KEY)
    )
    return districts.select(
        "kabupaten", "provinsi", "kecamatan", "candidates", "provinces"
    )


def location_register_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the location register, insert missing locations and verify the merge is idempotent."""
    warehouse = _create_warehouse(spark)
    existing = read_table(spark, data_dir, "location_register")
    register.import_register(warehouse, existing)
    locations = dimensions.with_island_group(
        read_locations(spark, data_dir), _read_islands(spark, data_dir)
    )
    locations = materialize(locations)
    register.merge_locations(warehouse, locations)
    if register.merge_locations(warehouse, locations):
        raise RuntimeError(
            "places were still absent from the register after merging them"
        )
    existing_keys = existing.select("id_lokasi", F.col("id_lokasi").alias("stored_id"))
    merged = warehouse.read(schema.DIM_LOCATION).join(
        existing_keys, "id_lokasi", "left"
    )
    return merged.select(
        "id_lokasi", "stored_id", *LOCATION_KEY, "latitude", "longitude", "zona_risiko"
    )


def weather_location_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weather location with its most specific match in the register."""
    return register.resolve_weather_locations(
        read_table(spark, data_dir, WEATHER.table),
        read_table(spark, data_dir, "location_register"),
    )


def dim_weather_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weather dimension in monthly batches, replaying the last to simulate a restart."""
    table = Table(spark, run_folder(spark, "weather-history"), WEATHER_HISTORY_SCHEMA)
    loads = MonthlyWeatherLoads(SourceFolder(spark, data_dir).read(WEATHER))
    for month in loads.months + loads.months[-1:]:
        loads.load(month, table)
    return table.read()


def _create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, run_folder(spark, "warehouse"))


def _read_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    return SourceFolder(spark, data_dir).islands()


def _create_warehouse_with_locations(
    spark: SparkSession, data_dir: str, weather: DataFrame
) -> Warehouse:
    warehouse = _create_warehouse(spark)
    incidents = read_incidents(spark, data_dir)
    dimensions.load_locations(
        warehouse, incidents, weather, _read_islands(spark, data_dir)
    )
    return warehouse
