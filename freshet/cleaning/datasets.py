"""Cleaned datasets, computed on demand from a directory of Parquet sources."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from freshet.cleaning.environment import clean_environment
from freshet.cleaning.features import add_numeric_features
from freshet.cleaning.incidents import clean_incidents
from freshet.cleaning.weather import (
    SITE,
    count_readings,
    aggregate_daily_weather,
    filter_valid_readings,
)
from freshet.session import map_concurrently
from freshet.sources.extract import ENVIRONMENT, INCIDENTS, WEATHER, SourceFolder
from freshet.sources.snapshots import Snapshots
from freshet.sources.workspace import materialize

DATASET_NAMES = ("incidents", "environment", "weather", "features")


@dataclass(frozen=True)
class Datasets:
    """Outputs of the transform stage, consumed by downstream stages."""

    incidents: DataFrame
    environment: DataFrame
    weather: DataFrame
    features: DataFrame

    @classmethod
    def from_snapshots(cls, snapshots: Snapshots, timestamp: str) -> "Datasets":
        """Read the four datasets published under the given snapshot timestamp."""
        return cls(*[snapshots.read(name, timestamp) for name in DATASET_NAMES])

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "Datasets":
        """Clean and materialize each source once, for jobs that read the results repeatedly."""
        incidents, environment, weather = map_concurrently(
            spark,
            lambda read_fn: materialize(read_fn(spark, data_dir)),
            (read_incidents, read_environment, read_daily_weather),
        )
        return cls(incidents, environment, weather, add_numeric_features(environment))


def get_district_column(dataset: str) -> str:
    """Return the name of the dataset's district column."""
    return "kota_kabupaten" if dataset == "weather" else "kabupaten"


def read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the disaster reports and return cleaned flood events."""
    return clean_incidents(SourceFolder(spark, data_dir).read(INCIDENTS))


def read_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the monthly environment records."""
    return clean_environment(SourceFolder(spark, data_dir).read(ENVIRONMENT))


def read_valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw weather readings that are valid for daily aggregation."""
    return filter_valid_readings(SourceFolder(spark, data_dir).read(WEATHER))


def read_weather_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily weather's villages and coordinates without running the daily aggregation."""
    return count_readings(read_valid_readings(spark, data_dir), SITE)


def read_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the weather readings and aggregate them by village and day."""
    return aggregate_daily_weather(SourceFolder(spark, data_dir).read(WEATHER))
