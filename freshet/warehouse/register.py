"""Import, merge and query a location register populated by earlier loads and manual edits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.functions.columns import all_of
from freshet.functions.text import standard_names
from freshet.operators.combine import null_safe_anti_join, lookup_join, union_all
from freshet.warehouse.schema import DIM_LOCATION, LOCATION_KEY
from freshet.warehouse.storage import Warehouse

_WEATHER_LOCATION_KEY = ("provinsi", "kota_kabupaten", "kecamatan")


def import_register(warehouse: Warehouse, register: DataFrame) -> int:
    """Seed an empty location dimension from a register, preserving keys, duplicates and nulls."""
    table = warehouse.table(DIM_LOCATION)
    if table.parts():
        raise ValueError(
            f"{table.path} already holds locations, whose keys could clash"
        )
    warehouse.create(DIM_LOCATION)
    return warehouse.append(DIM_LOCATION, union_all([table.read(), register]))


def merge_locations(warehouse: Warehouse, locations: DataFrame) -> int:
    """Insert missing locations, matching on standardized names, and return the inserted count."""
    existing = warehouse.read(DIM_LOCATION).withColumns(standard_names(*LOCATION_KEY))
    return warehouse.insert(
        DIM_LOCATION, null_safe_anti_join(locations, existing, LOCATION_KEY)
    )


def resolve_weather_locations(readings: DataFrame, register: DataFrame) -> DataFrame:
    """Resolve each location in the raw readings to its most specific match in the register.

    ``match_level`` is 1 for an exact match, 2 for a district fallback and 3 for a province
    fallback. Duplicate register entries resolve to the smallest surrogate key.
    """
    lookup = (
        register.withColumns(standard_names(*LOCATION_KEY))
        .withColumnRenamed("kabupaten", "kota_kabupaten")
        .where(F.col("provinsi").isNotNull())
        .groupBy(*_WEATHER_LOCATION_KEY)
        .agg(F.min("id_lokasi").alias("id_lokasi"))
    )
    raw_name_counts = readings.groupBy(*_WEATHER_LOCATION_KEY).count()
    locations = (
        raw_name_counts.withColumns(standard_names(*_WEATHER_LOCATION_KEY))
        .groupBy(*_WEATHER_LOCATION_KEY)
        .agg(F.sum("count").alias("readings"))
    )
    match_cols = []
    for level, depth in enumerate(range(len(_WEATHER_LOCATION_KEY), 0, -1), start=1):
        join_keys, null_cols = (
            _WEATHER_LOCATION_KEY[:depth],
            _WEATHER_LOCATION_KEY[depth:],
        )
        match = F.struct("id_lokasi", F.lit(level).alias("match_level")).alias(
            f"match_{level}"
        )
        candidates = lookup.where(all_of(F.col(name).isNull() for name in null_cols))
        locations = lookup_join(
            locations, candidates.select(*join_keys, match), join_keys, nulls_equal=True
        )
        match_cols.append(f"match_{level}")
    resolved = locations.withColumn("closest", F.coalesce(*match_cols))
    return resolved.select(*_WEATHER_LOCATION_KEY, "readings", "closest.*")
