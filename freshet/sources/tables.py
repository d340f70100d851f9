"""Reader for input tables stored as ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from freshet.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
