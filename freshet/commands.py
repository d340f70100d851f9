"""CLI command handlers. Each takes the parsed options and returns the report to print.

The handlers' names and docstrings are also the subcommand names and help text.
"""

from argparse import Namespace

from pyspark.sql import DataFrame

from freshet.cleaning.features import drop_indicator_columns
from freshet.evaluation.metric_files import compare_models
from freshet.models.classifiers import RiskForest
from freshet.models.scoring import (
    flood_forecasts,
    load_booster_for,
    load_forecaster,
    village_alerts,
)
from freshet.plans.audit import audit_drops
from freshet.plans.critical_districts import predictions_by_district
from freshet.plans.dashboard import refresh_dashboard
from freshet.plans.early_warning import publish_warnings, score_facts
from freshet.plans.export import CHECKSUM_COLUMNS, export_reports, export_totals
from freshet.plans.stages import Outputs, run_stages
from freshet.plans.streams import create_stream_job
from freshet.plans.train_all import MODEL_KINDS, TrainingOptions
from freshet.reports.detail import investigation_rows, investigation_summary
from freshet.reports.filters import DetailFilter, GlobalFilter
from freshet.reports.overview import headline
from freshet.reports.subtotals import Facts
from freshet.reports.view_analyses import ANALYSES, all_analyses
from freshet.sources.extract import SourceFolder
from freshet.sources.schemas import SCHEMAS
from freshet.sources.snapshots import new_snapshot_timestamp
from freshet.sources.store import OutputNotFoundError
from freshet.streaming.job import read_parquet_stream
from freshet.warehouse.dimensions import extract_locations
from freshet.warehouse.integrity import check_referential_integrity
from freshet.warehouse.schema import FACT_FLOOD, SCORE_COLUMNS
from freshet.warehouse.scores import merge_scores, set_aside_unmatched
from freshet.warehouse.view import register_analysis_view, register_tables


def run(options: Namespace, outputs: Outputs) -> DataFrame:
    """Clean the sources, load the warehouse, train the models and refresh the charts."""
    sources = _build_source_folder(options, outputs) if options.sources else None
    training_options = TrainingOptions(
        skip_sequence=options.skip_sequence,
        recurrent=options.recurrent,
        explain=options.explain,
        weather_booster=options.weather_booster,
        folds=options.folds,
    )
    return run_stages(
        sources,
        outputs,
        options.stage,
        options.skip_load,
        training_options,
        options.stamp,
    )


def audit(options: Namespace, outputs: Outputs) -> DataFrame:
    """Quarantine the source rows dropped during cleaning and loading, and count them by reason."""
    return audit_drops(
        _build_source_folder(options, outputs),
        f"{outputs.root}/dropped",
        new_snapshot_timestamp(),
    )


def charts(options: Namespace, outputs: Outputs) -> DataFrame:
    """Refresh all chart data for the selected years and provinces."""
    return refresh_dashboard(
        outputs.snapshots, outputs.charts, _build_global_filter(options)
    )


def figures(options: Namespace, outputs: Outputs) -> DataFrame:
    """Show the key metrics and the rainfall warning for the selected years and provinces."""
    events, records, weather = map(
        outputs.snapshots.read, ("incidents", "environment", "weather")
    )
    return headline(
        events,
        Facts(records, extract_locations(events, weather)),
        _build_global_filter(options),
    )


def critical(options: Namespace, outputs: Outputs) -> DataFrame:
    """Show districts with a critical risk prediction for the selected years and provinces."""
    events, features, weather = map(
        outputs.snapshots.read, ("incidents", "features", "weather")
    )
    risk_model = outputs.models.load(RiskForest)
    filters = {"choice": _build_global_filter(options)}
    districts_df = predictions_by_district(
        risk_model, features, extract_locations(events, weather), filters
    )
    return districts_df.drop("filter_name").orderBy(
        "predicted_critical", ascending=False
    )


def detail(options: Namespace, outputs: Outputs) -> DataFrame:
    """List or summarize monthly records filtered by district, season, risk level or flood label."""
    detail_filter = DetailFilter(
        options.district, options.season, options.risk, options.flooded
    )
    detail_df = investigation_rows(outputs.snapshots.read("environment"), detail_filter)
    return investigation_summary(detail_df) if options.summary else detail_df


def export(options: Namespace, outputs: Outputs) -> DataFrame:
    """Export the latest flood events, features and daily weather as CSV reports."""
    reports = {name: outputs.snapshots.read(name) for name in CHECKSUM_COLUMNS}
    reports["features"] = drop_indicator_columns(reports["features"])
    export_reports(outputs.spark, reports, outputs.exports)
    return export_totals(outputs.spark, outputs.exports).orderBy("report", "tahun")


def compare(options: Namespace, outputs: Outputs) -> DataFrame:
    """Show the stored models' test metrics side by side."""
    metric_files = outputs.models.metric_files(filter(outputs.models.has, MODEL_KINDS))
    return compare_models(metric_files).drop("file_id").orderBy("model_kind")


def warn(options: Namespace, outputs: Outputs) -> DataFrame:
    """Publish each sub-district's current warning from the stored models."""
    features = outputs.snapshots.read("features")
    alerts = publish_warnings(
        features, outputs.models, outputs.warnings, new_snapshot_timestamp()
    )
    return alerts.where("emergency")


def forecast(options: Namespace, outputs: Outputs) -> DataFrame:
    """Publish each sub-district's flood probability for the month after its latest record."""
    scored_df = flood_forecasts(
        load_forecaster(outputs.models), outputs.snapshots.read("features")
    )
    forecasts_df = scored_df.where("next_label IS NULL").drop("next_label")
    published_df = outputs.warnings.publish(
        "forecasts", forecasts_df, new_snapshot_timestamp()
    )
    return published_df.orderBy("prob_banjir", ascending=False)


def villages(options: Namespace, outputs: Outputs) -> DataFrame:
    """Publish each village-day's anomaly score and alert level from the stored weather booster."""
    daily_weather = outputs.snapshots.read("weather")
    booster = load_booster_for(daily_weather, outputs.models)
    if booster is None:
        raise OutputNotFoundError(
            "no booster for daily weather; run the ml stage with --weather-booster"
        )
    alerts = village_alerts(booster, daily_weather, options.threshold)
    published_df = outputs.warnings.publish(
        "village_alerts", alerts, new_snapshot_timestamp()
    )
    return published_df.where("is_anomali").orderBy(
        "tanggal", "skor_anomali", ascending=False
    )


def score(options: Namespace, outputs: Outputs) -> DataFrame:
    """Write scores from the stored models or external files to the warehouse fact table."""
    warehouse = outputs.warehouse
    timestamp = warehouse.snapshot_stamp(FACT_FLOOD, options.stamp)
    if options.deliveries:
        reader = outputs.spark.read.schema(SCHEMAS["score_deliveries"])
        external_scores = reader.parquet(options.deliveries)
        merge_scores(warehouse, external_scores, timestamp)
        set_aside_unmatched(warehouse, external_scores, timestamp)
    else:
        score_facts(
            warehouse,
            outputs.snapshots.read("features", timestamp),
            outputs.models,
            timestamp,
        )
    return (
        warehouse.read_snapshot(FACT_FLOOD, timestamp)
        .select("record_no", *SCORE_COLUMNS)
        .summary("count")
    )


def analyse(options: Namespace, outputs: Outputs) -> DataFrame:
    """Run one of the standard analyses, or all three, on the warehouse's analysis view."""
    view = register_analysis_view(outputs.warehouse, stamp=options.stamp)
    return ANALYSES.get(options.report, all_analyses)(view)


def check(options: Namespace, outputs: Outputs) -> DataFrame:
    """Validate the warehouse's foreign keys."""
    return check_referential_integrity(outputs.warehouse).orderBy(
        "child_table", "parent_table"
    )


def sql(options: Namespace, outputs: Outputs) -> DataFrame:
    """Run a Spark SQL statement over the warehouse's tables and its analysis view."""
    register_tables(outputs.warehouse)
    register_analysis_view(outputs.warehouse, stamp=options.stamp)
    return outputs.spark.sql(options.statement)


def stream(options: Namespace, outputs: Outputs) -> DataFrame:
    """Update a streaming job's table from an input directory, once or continuously."""
    job, schema = create_stream_job(outputs, options.job)
    stream_df = read_parquet_stream(outputs.spark, options.inbox, schema)
    if options.every:
        job.start(stream_df, processingTime=options.every).awaitTermination()
    else:
        job.catch_up(stream_df)
    return job.result()


def _build_source_folder(options: Namespace, outputs: Outputs) -> SourceFolder:
    return SourceFolder(outputs.spark, options.sources, options.format, options.sheets)


def _build_global_filter(options: Namespace) -> GlobalFilter:
    return GlobalFilter(
        tuple(options.years) if options.years else None, tuple(options.provinces)
    )
