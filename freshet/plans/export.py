"""The three CSV reports that dashboard users can download."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.cleaning.datasets import get_district_column
from freshet.operators.combine import union_all
from freshet.session import map_concurrently
from freshet.sources.csv_files import read_csv, write_csv
from freshet.sources.store import Revisions, read_published_schema

# Maps each report to the column whose yearly total serves as its checksum.
CHECKSUM_COLUMNS = {
    "incidents": "rumah_terendam",
    "features": "avg_rainfall",
    "weather": "curah_hujan_mm",
}


def export_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], folder: str
) -> None:
    """Publish each report as UTF-8 CSV files with headers, replacing any previous export."""

    def export(name: str) -> None:
        with Revisions(spark, f"{folder}/{name}").publish(
            reports[name].schema
        ) as target:
            write_csv(reports[name], target)

    map_concurrently(spark, export, reports)


def read_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the latest export of a report using the schema it was published with."""
    revision_path = Revisions(spark, f"{folder}/{name}").current()
    return read_csv(spark, revision_path, read_published_schema(spark, revision_path))


def export_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute row count, district count and checksum per report and year from the exported files."""
    exported_rows = union_all(
        read_export(spark, folder, name).select(
            F.lit(name).alias("report"),
            "tahun",
            F.col(get_district_column(name)).alias("district"),
            F.col(measure).cast("double").alias("measure"),
        )
        for name, measure in CHECKSUM_COLUMNS.items()
    )
    return exported_rows.groupBy("report", "tahun").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("district").alias("districts"),
        F.sum("measure").alias("measure_total"),
    )
