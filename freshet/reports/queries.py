"""Report queries over a directory of Parquet sources."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from freshet.cleaning.datasets import (
    read_daily_weather,
    read_environment,
    read_incidents,
    read_valid_readings,
)
from freshet.cleaning.features import add_numeric_features
from freshet.reports import alerts, detail, estimates, fact_summaries, overview
from freshet.reports.subtotals import Facts
from freshet.reports.view_analyses import all_analyses
from freshet.sources.tables import read_table
from freshet.warehouse.queries import read_locations
from freshet.warehouse.schema import TABLES
from freshet.warehouse.storage import Warehouse

# The dashboard's default filter settings.
PRESET_FILTERS = {}


def view_top_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten provinces with the most flood-affected fact rows."""
    incidents = read_incidents(spark, data_dir)
    return fact_summaries.most_affected_provinces(incidents, _facts(spark, data_dir))


def view_rain_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean rainfall and elevation of fact rows by flood label."""
    return fact_summaries.means_by_flood_label(_facts(spark, data_dir))


def view_season_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows by season and risk level."""
    return fact_summaries.counts_by_season_and_risk(_facts(spark, data_dir))


def province_ranking_by_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return province rankings and impact totals for every range on the year slider."""
    return overview.rankings_for_all_year_ranges(read_incidents(spark, data_dir))


def rain_warning_badge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean rainfall and its risk level for each province and year filter combination."""
    return alerts.rain_badges(_facts(spark, data_dir))


def district_risk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count districts and sub-districts by month and risk level."""
    return alerts.places_per_risk_level(read_environment(spark, data_dir))


def emergency_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all high- or critical-risk records with their supporting metrics."""
    return alerts.emergencies(add_numeric_features(read_environment(spark, data_dir)))


def alert_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions and actual floods for each logged model and alert level."""
    return alerts.alerts_against_floods(read_table(spark, data_dir, "holdout_scores"))


def detail_filter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the investigation table's summary metrics for every filter combination."""
    return detail.summaries_for_all_filters(read_environment(spark, data_dir))


def approx_district_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median terrain measures per district."""
    return estimates.district_medians(read_environment(spark, data_dir))


def approx_rain_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily rainfall quartiles by province and flood label."""
    return estimates.daily_rain_quartiles(read_daily_weather(spark, data_dir))


def approx_distinct_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of reporting districts and villages, per month and overall."""
    return estimates.reporting_places(read_valid_readings(spark, data_dir))


def _facts(spark: SparkSession, data_dir: str) -> Facts:
    return Facts(read_environment(spark, data_dir), read_locations(spark, data_dir))
