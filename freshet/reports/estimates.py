"""Single-pass estimates from mergeable sketches, for groups too large to sort or deduplicate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.cleaning.environment import TERRAIN_MEASURES
from freshet.cleaning.weather import VILLAGE, count_readings
from freshet.functions.columns import all_not_null, alias_columns
from freshet.operators.combine import union_all
from freshet.reports.charts import QUARTILES

# A quantile's relative rank error is at most 1 / accuracy, regardless of group size.
QUANTILE_ACCURACY = 1000
# Distinct counts are exact up to 2**14, and beyond that have a standard error below 1%.
SKETCH_BITS = 14


def district_medians(
    environment: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Return the exact record count and approximate median terrain measures per district."""
    medians = {
        name: F.percentile_approx(name, 0.5, accuracy) for name in TERRAIN_MEASURES
    }
    with_district = environment.where(F.col("kabupaten").isNotNull())
    return with_district.groupBy("kabupaten").agg(
        F.count("*").alias("records"), *alias_columns(medians)
    )


def daily_rain_quartiles(
    daily_weather: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Return exact min/max and approximate quartiles of rainfall by province and flood label."""
    quartiles = F.percentile_approx(
        "curah_hujan_mm", list(QUARTILES.values()), accuracy
    )
    return daily_weather.groupBy("provinsi", "label_banjir").agg(
        F.count("*").alias("daily_rows"),
        F.min("curah_hujan_mm").alias("min_rain"),
        *[quartiles[index].alias(name) for index, name in enumerate(QUARTILES)],
        F.max("curah_hujan_mm").alias("max_rain"),
    )


def reporting_places(
    valid_readings: DataFrame, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Estimate monthly distinct counts of reporting districts, villages and flooded villages.

    Readings with an incomplete village key are excluded. The row with a null ``month_start`` is
    the grand total, computed by merging the monthly sketches. Uses theta sketches because their
    estimates, unlike HyperLogLog's, don't depend on row order.
    """
    village_hash = F.xxhash64(*VILLAGE)
    sketch_keys = {
        "districts": F.xxhash64("provinsi", "kota_kabupaten"),
        "villages": village_hash,
        "flooded_villages": F.when(F.col("label_banjir"), village_hash),
    }
    sketches = {
        name: F.theta_sketch_agg(key, sketch_bits) for name, key in sketch_keys.items()
    }
    with_month = valid_readings.withColumn("month_start", F.trunc("tanggal", "month"))
    monthly = (
        count_readings(with_month, ["month_start", *VILLAGE, "label_banjir"])
        .where(all_not_null(VILLAGE))
        .groupBy("month_start")
        .agg(F.sum("readings").alias("readings"), *alias_columns(sketches))
    )
    grand_total = monthly.agg(
        F.zeroifnull(F.sum("readings")).alias("readings"),
        *alias_columns(
            {name: F.theta_union_agg(name, sketch_bits) for name in sketches}
        ),
    )
    estimates = {name: F.theta_sketch_estimate(name) for name in sketches}
    return union_all([monthly, grand_total]).withColumns(estimates)
