"""Clean monthly environment records: clip measures and derive the date, season and risk level."""

import logging
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.functions.columns import alias_columns
from freshet.functions.dates import first_of_month, season
from freshet.functions.levels import risk_level
from freshet.functions.numbers import clip, finite_or_null
from freshet.functions.text import standard_names
from freshet.sources.snapshots import Snapshots

log = logging.getLogger(__name__)

# The physically possible range of each measure; None means no upper bound.
MEASURE_RANGES = {
    "avg_rainfall": (0, None),
    "max_rainfall": (0, None),
    "avg_temperature": (10, 50),
    "elevation": (0, None),
    "ndvi": (-1, 1),
    "slope": (0, 90),
    "soil_moisture": (0, 100),
}
TERRAIN_MEASURES = ("elevation", "slope", "ndvi", "soil_moisture")
SUBDISTRICT = ("kabupaten", "kecamatan")


def clean_environment(records: DataFrame) -> DataFrame:
    """Apply row-level cleaning to batch or streaming records. No rows are dropped."""
    cleaned_df = records.select("record_no", *_cleaned_columns())
    return cleaned_df.withColumn("status_risiko", risk_level(F.col("avg_rainfall")))


def publish_environment(
    records: DataFrame, snapshots: Snapshots, timestamp: str
) -> DataFrame:
    """Publish the cleaned records as a snapshot and log the distinct land-cover class count."""
    environment = snapshots.publish(
        "environment", clean_environment(records), timestamp
    )
    (num_classes,) = environment.agg(F.count_distinct("landcover_class")).first()
    log.info("environment records have %d land-cover classes", num_classes)
    return environment


@cache
def _cleaned_columns() -> list[Column]:
    year, month = F.col("tahun"), F.col("bulan")
    measures = {
        name: clip(F.col(name), *bounds) for name, bounds in MEASURE_RANGES.items()
    }
    return alias_columns(
        {
            **standard_names(*SUBDISTRICT),
            "latitude": finite_or_null(F.col("latitude")),
            "longitude": finite_or_null(F.col("longitude")),
            **measures,
            **standard_names("landcover_class"),
            "tahun": year,
            "bulan": month,
            "tanggal": first_of_month(year, month),
            "musim": season(month),
            "label_banjir": F.coalesce(F.col("banjir") != 0, F.lit(False)),
        }
    )
