"""Build and load the date, location, weather and environment dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.cleaning.environment import SUBDISTRICT, TERRAIN_MEASURES
from freshet.functions.columns import nulls_last
from freshet.functions.dates import day_name, monday_week, month_name, year_month_season
from freshet.operators.combine import null_safe_join, union_all
from freshet.operators.picking import first_per_key
from freshet.operators.statistics import medians_and_mode
from freshet.warehouse.schema import (
    DIM_DATE,
    DIM_ENVIRONMENT,
    DIM_LOCATION,
    DIM_WEATHER,
    LOCATION_KEY,
)
from freshet.warehouse.storage import Warehouse

_WEATHER_COLUMN_RENAMES = {
    "kota_kabupaten": "kabupaten",
    "kecepatan_angin_kmh": "kecepatan_angin",
}


def build_date_dimension(*datasets: DataFrame) -> DataFrame:
    """Build one row of calendar attributes per distinct ``tanggal``, keyed by yyyymmdd."""
    day = F.col("tanggal")
    dates = union_all(df.select("tanggal") for df in datasets).distinct()
    return dates.where(day.isNotNull()).withColumns(
        {
            "id_waktu": F.year(day) * 10_000 + F.month(day) * 100 + F.day(day),
            **year_month_season("tanggal"),
            "hari": F.day(day),
            "kuartal": F.quarter(day),
            "nama_bulan": month_name(day),
            "nama_hari": day_name(day),
            "semester": F.when(F.month(day) <= 6, 1).otherwise(2),
            "minggu_ke": monday_week(day),
        }
    )


def extract_locations(incidents: DataFrame, weather: DataFrame) -> DataFrame:
    """Return distinct locations with a province from incidents and weather (daily rows or sites).

    Incident locations take precedence and have no coordinates. Others use their first village's.
    """
    incident_locations = incidents.select(
        "provinsi", "kabupaten", F.lit(0).alias("precedence")
    )
    villages = (
        weather.withColumnsRenamed(_WEATHER_COLUMN_RENAMES)
        .select(
            *LOCATION_KEY,
            "kelurahan_desa",
            "latitude",
            "longitude",
            F.lit(1).alias("precedence"),
        )
        .distinct()
    )
    order_by = ["precedence", *nulls_last("kelurahan_desa"), "latitude", "longitude"]
    locations = first_per_key(
        union_all([villages, incident_locations]), LOCATION_KEY, order_by
    )
    return locations.where(F.col("provinsi").isNotNull()).select(
        *LOCATION_KEY, "latitude", "longitude"
    )


def with_island_group(locations: DataFrame, islands: DataFrame) -> DataFrame:
    """Add ``pulau``, the province's island group; null if the lookup doesn't list the province."""
    return locations.join(islands, "provinsi", "left")


def select_district_locations(locations: DataFrame) -> DataFrame:
    """Select one location per district name, for joining records that have no province.

    District-level locations take precedence over sub-districts. A ``provinces`` count
    greater than 1 indicates an ambiguous district name.
    """
    return first_per_key(
        locations.where(F.col("kabupaten").isNotNull()),
        ["kabupaten"],
        [F.col("kecamatan").isNotNull(), "provinsi", "kecamatan"],
        candidates=F.count("*"),
        provinces=F.count_distinct("provinsi"),
    )


def select_location_weather(daily_weather: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate daily weather by location and date, keeping the first village by name."""
    renamed_df = daily_weather.withColumnsRenamed(_WEATHER_COLUMN_RENAMES).drop(
        "tahun", "bulan", "musim"
    )
    order_by = [*nulls_last("kelurahan_desa"), "latitude", "longitude", "label_banjir"]
    # An aggregate blocks predicate pushdown, which would re-standardise every reading's province.
    has_province = F.count("provinsi") > 0
    deduplicated_df = first_per_key(
        renamed_df,
        ["tanggal", *LOCATION_KEY, *extra_keys],
        order_by,
        has_province=has_province,
    )
    return deduplicated_df.where("has_province").drop("has_province")


def build_terrain_profiles(environment: DataFrame) -> DataFrame:
    """Compute the median terrain measures and most frequent land cover per sub-district."""
    return medians_and_mode(
        environment, SUBDISTRICT, TERRAIN_MEASURES, "landcover_class"
    )


def load_dates(warehouse: Warehouse, *datasets: DataFrame) -> int:
    """Insert new dates from the datasets into the date dimension."""
    return warehouse.insert_absent(DIM_DATE, build_date_dimension(*datasets))


def load_locations(
    warehouse: Warehouse, incidents: DataFrame, weather: DataFrame, islands: DataFrame
) -> int:
    """Insert new locations from the incident and weather data into the location dimension."""
    locations = with_island_group(extract_locations(incidents, weather), islands)
    return warehouse.insert_absent(DIM_LOCATION, locations)


def load_weather(warehouse: Warehouse, daily_weather: DataFrame) -> int:
    """Insert weather for new (date, location) pairs, skipping unknown locations."""
    location_keys = warehouse.read(DIM_LOCATION).select("id_lokasi", *LOCATION_KEY)
    keyed_weather = null_safe_join(
        select_location_weather(daily_weather), location_keys, LOCATION_KEY, "inner"
    )
    return warehouse.insert_absent(DIM_WEATHER, keyed_weather)


def load_environment(warehouse: Warehouse, environment: DataFrame) -> int:
    """Insert missing terrain profiles for known districts, using each one's first sub-district."""
    profiles = first_per_key(
        build_terrain_profiles(environment), ["kabupaten"], nulls_last("kecamatan")
    )
    location_keys = select_district_locations(warehouse.read(DIM_LOCATION)).select(
        "kabupaten", "id_lokasi"
    )
    keyed_profiles = profiles.withColumnRenamed("kecamatan", "profile_kecamatan").join(
        location_keys, "kabupaten"
    )
    return warehouse.insert_absent(DIM_ENVIRONMENT, keyed_profiles)


def read_month_start_weather(warehouse: Warehouse) -> DataFrame:
    """Read the first-of-month weather that facts can reference, pruning all other partitions."""
    return warehouse.table(DIM_WEATHER).read(
        wanted=lambda partition: partition % 100 == 1
    )


def with_location_names(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Add location names by left-joining the location dimension on ``id_lokasi``."""
    return df.join(
        warehouse.read(DIM_LOCATION).select("id_lokasi", *LOCATION_KEY),
        "id_lokasi",
        "left",
    )
