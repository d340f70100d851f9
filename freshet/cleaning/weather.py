"""Aggregate three-hourly weather readings by village and day."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.functions.columns import all_not_null, pushdown_barrier, alias_columns
from freshet.functions.dates import parse_local_time, year_month_season
from freshet.functions.numbers import clip, finite_or_null, is_finite, round_half_even
from freshet.functions.text import standard_names
from freshet.sources.snapshots import Snapshots

# The physically possible range of each measure; None means no upper bound.
MEASURE_RANGES = {
    "suhu_celcius": (10, 50),
    "kelembapan_persen": (0, 100),
    "curah_hujan_mm": (0, None),
    "kecepatan_angin_kmh": (0, None),
}
VILLAGE = ("provinsi", "kota_kabupaten", "kecamatan", "kelurahan_desa")
SITE = (*VILLAGE, "latitude", "longitude")
DAY_KEY = (*SITE, "tanggal", "label_banjir")
DECIMALS = 3

# Key columns that must be non-null. They come first in the grouping key because they distinguish
# rows faster than the place names do.
_REQUIRED_COLUMNS = ("latitude", "tanggal", "longitude", "label_banjir")


@cache
def reading_time() -> Column:
    """Parse a raw reading's local timestamp, returning null if it is invalid."""
    return parse_local_time(F.col("waktu_lokal"))


@cache
def has_position_and_label() -> Column:
    """Check that a raw reading has the finite coordinates and flood label the daily key needs."""
    has_coordinates = is_finite(F.col("latitude")) & is_finite(F.col("longitude"))
    return F.coalesce(has_coordinates, F.lit(False)) & F.col("label_banjir").isNotNull()


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep raw readings that are valid for daily aggregation and add their date as ``tanggal``."""
    valid_df = readings.where(reading_time().isNotNull() & has_position_and_label())
    return valid_df.withColumn("tanggal", _cleaned_columns()["tanggal"])


def clean_readings(readings: DataFrame) -> DataFrame:
    """Standardize names, clip measures and derive each reading's date. No rows are dropped."""
    return readings.withColumns(_cleaned_columns())


def count_readings(valid_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count valid readings by name, coordinate or label columns, then clean those columns.

    Cleaning once per distinct raw key instead of once per reading saves most of the work. The
    trade-off is that a location gets one row per raw spelling.
    """
    cleaned_cols = {
        name: _cleaned_columns().get(name, F.col(name)) for name in group_cols
    }
    counts_df = valid_df.groupBy(*group_cols).agg(F.count("*").alias("readings"))
    return counts_df.select(pushdown_barrier(cleaned_cols), "readings")


def aggregate_daily_weather(
    readings: DataFrame, extra_group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate batch or streaming raw readings by day in a single shuffle.

    Rainfall is summed, the other measures are averaged, and the weather condition is the mode.
    The flood label is part of the key, so a day with both labels produces two rows. Any
    ``extra_group_cols`` are appended to the grouping key.
    """
    # Drop invalid readings after grouping, since filtering first would parse each timestamp twice.
    is_valid = F.bool_and(all_not_null(_REQUIRED_COLUMNS)).alias("is_usable")
    aggregations = {
        **_daily_aggregations(),
        "kondisi_cuaca": F.mode("kondisi_cuaca", deterministic=True),
    }
    return (
        clean_readings(readings)
        .groupBy(*_REQUIRED_COLUMNS, *VILLAGE, *extra_group_cols)
        .agg(is_valid, *alias_columns(aggregations))
        .where("is_usable")
        .select(
            *DAY_KEY,
            *extra_group_cols,
            *aggregations,
            *alias_columns(year_month_season("tanggal"))
        )
    )


def publish_weather(
    readings: DataFrame, snapshots: Snapshots, timestamp: str
) -> DataFrame:
    """Publish the daily weather aggregates as a snapshot."""
    return snapshots.publish("weather", aggregate_daily_weather(readings), timestamp)


@cache
def _cleaned_columns() -> dict[str, Column]:
    return {
        **standard_names(*VILLAGE),
        **{name: clip(F.col(name), *bounds) for name, bounds in MEASURE_RANGES.items()},
        "latitude": round_half_even(finite_or_null(F.col("latitude")), DECIMALS),
        "longitude": round_half_even(finite_or_null(F.col("longitude")), DECIMALS),
        "tanggal": reading_time().cast("date"),
        "label_banjir": F.col("label_banjir") != 0,
    }


@cache
def _daily_aggregations() -> dict[str, Column]:
    aggregations = {name: F.avg(name) for name in MEASURE_RANGES}
    aggregations["curah_hujan_mm"] = F.zeroifnull(F.sum("curah_hujan_mm"))
    return {
        name: round_half_even(expr, DECIMALS) for name, expr in aggregations.items()
    }
