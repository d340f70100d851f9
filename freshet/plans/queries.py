"""End-to-end jobs over a folder of Parquet sources. Each job writes to its own output folder."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshet.cleaning.datasets import (
    Datasets,
    read_daily_weather,
    read_environment,
    read_incidents,
)
from freshet.cleaning.features import (
    build_features,
    publish_features,
    drop_indicator_columns,
)
from freshet.models.classifiers import RiskForest
from freshet.models.examples import (
    anomaly_examples,
    empty_without_examples,
    risk_examples,
    sequence_examples,
    train_if_possible,
)
from freshet.models.training import (
    train_anomaly_model,
    train_risk_model,
    train_sequence_model,
)
from freshet.operators.combine import union_all
from freshet.plans.audit import audit_drops
from freshet.plans.critical_districts import predictions_by_district
from freshet.plans.export import export_reports, export_totals
from freshet.reports.queries import PRESET_FILTERS
from freshet.session import run_concurrently
from freshet.sources.extract import SourceFolder
from freshet.sources.snapshots import new_snapshot_timestamp
from freshet.sources.workspace import materialize, run_folder
from freshet.warehouse import schema
from freshet.warehouse.queries import read_locations


def cleaning_drop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows dropped during cleaning and loading, and count them by source and reason."""
    return audit_drops(
        SourceFolder(spark, data_dir),
        run_folder(spark, "dropped"),
        new_snapshot_timestamp(),
    )


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export flood events, features and daily weather as CSV, and return their yearly totals."""
    reports = {
        "weather": read_daily_weather(spark, data_dir),
        "incidents": read_incidents(spark, data_dir),
        "features": drop_indicator_columns(
            build_features(read_environment(spark, data_dir))
        ),
    }
    folder = run_folder(spark, "exports")
    export_reports(spark, reports, folder)
    return export_totals(spark, folder)


def _materialize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        drop_indicator_columns(build_features(read_environment(spark, data_dir)))
    )
