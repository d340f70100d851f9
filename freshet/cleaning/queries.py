"""Cleaning jobs that read from a directory of Parquet sources."""

from pyspark.sql import DataFrame, SparkSession

from freshet.cleaning.datasets import read_environment
from freshet.cleaning.environment import publish_environment
from freshet.cleaning.features import publish_features, drop_indicator_columns
from freshet.cleaning.incidents import publish_incidents
from freshet.cleaning.landcover import build_long_indicators
from freshet.cleaning.places import build_place_name_lookup
from freshet.cleaning.weather import publish_weather
from freshet.sources.extract import ENVIRONMENT, INCIDENTS, WEATHER, SourceFolder
from freshet.sources.sheets import sheet_reports
from freshet.sources.snapshots import Snapshots, new_snapshot_timestamp
from freshet.sources.tables import read_table
from freshet.sources.workspace import run_folder


def place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw place name with the standardized form used in joins."""
    sources = SourceFolder(spark, data_dir)
    return build_place_name_lookup(
        *map(sources.read, (INCIDENTS, ENVIRONMENT, WEATHER))
    )


def incident_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the typed flood events, one per day and district."""
    reports = SourceFolder(spark, data_dir).read(INCIDENTS)
    return publish_incidents(
        reports, _create_snapshots(spark), new_snapshot_timestamp()
    )


def sheet_flood_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the typed flood events from the spreadsheet exports."""
    reports = sheet_reports(read_table(spark, data_dir, "incident_sheets"))
    return publish_incidents(
        reports, _create_snapshots(spark), new_snapshot_timestamp()
    )


def environment_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the monthly records with their date, season, label and risk level."""
    records = SourceFolder(spark, data_dir).read(ENVIRONMENT)
    return publish_environment(
        records, _create_snapshots(spark), new_snapshot_timestamp()
    )


def weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return weather aggregates by village and day."""
    readings = SourceFolder(spark, data_dir).read(WEATHER)
    return publish_weather(readings, _create_snapshots(spark), new_snapshot_timestamp())


def feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feature table and return it without the data-dependent indicator columns."""
    environment = read_environment(spark, data_dir)
    return drop_indicator_columns(
        publish_features(
            environment, _create_snapshots(spark), new_snapshot_timestamp()
        )
    )


def landcover_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the five most frequent land-cover classes, in long format."""
    return build_long_indicators(read_environment(spark, data_dir))


def _create_snapshots(spark: SparkSession) -> Snapshots:
    return Snapshots(spark, run_folder(spark, "snapshots"))
