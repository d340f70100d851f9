"""The investigation table and its summary metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.reports.filters import DetailFilter
from freshet.reports.subtotals import rain_totals, subtotals

_FILTERED_COLUMNS = ("kabupaten", "musim", "status_risiko", "label_banjir")


def investigation_rows(records: DataFrame, detail_filter: DetailFilter) -> DataFrame:
    """Filter the cleaned records and select the columns shown in the investigation table."""
    return records.where(detail_filter.passes()).select(
        "record_no",
        "kabupaten",
        "kecamatan",
        "tahun",
        "bulan",
        "musim",
        "avg_rainfall",
        "avg_temperature",
        "elevation",
        "ndvi",
        "status_risiko",
        "label_banjir",
    )


def investigation_summary(df: DataFrame) -> DataFrame:
    """Compute the record count, mean rainfall and district count for :func:`investigation_rows`."""
    return df.agg(
        F.count("*").alias("records"),
        F.avg("avg_rainfall").alias("mean_rain"),
        F.count_distinct("kabupaten").alias("districts"),
    )


def summaries_for_all_filters(records: DataFrame) -> DataFrame:
    """Compute the record count, mean rainfall and district count for each filter combination.

    Null means the filter is not set. The cube expands its input 16 times, so records are
    pre-aggregated. Records without a district count only when the district filter is not set.
    """
    return (
        subtotals(records, *_FILTERED_COLUMNS)
        .withColumn("district", F.col("kabupaten"))
        .cube(*_FILTERED_COLUMNS)
        .agg(
            *rain_totals(),
            F.count_distinct("district").alias("districts"),
            (F.grouping("kabupaten") == 1).alias("any_district"),
        )
        .where(F.col("any_district") | F.col("kabupaten").isNotNull())
        .drop("any_district")
    )
