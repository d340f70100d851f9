"""Early-warning panel metrics: rainfall badges, locations per risk level and alert counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.domain import (
    ALARM_THRESHOLD,
    ALERT_SCORE_LIMITS,
    EMERGENCY_LEVELS,
    RISK_LEVELS,
)
from freshet.functions.levels import alert_level, risk_level
from freshet.operators.grids import sums_on_grid
from freshet.reports.subtotals import Facts, rain_totals


def rain_badges(facts: Facts) -> DataFrame:
    """Compute mean rainfall and its risk level per province and year. A null key means 'all'."""
    means = facts.per_district("tahun").cube("provinsi", "tahun").agg(*rain_totals())
    return means.withColumn("status_risiko", risk_level(F.col("mean_rain")))


def places_per_risk_level(records: DataFrame) -> DataFrame:
    """Count districts and sub-districts per month and risk level, including zero counts."""
    districts = (
        records.where(F.col("tanggal").isNotNull() & F.col("kabupaten").isNotNull())
        .groupBy("tanggal", "status_risiko", "kabupaten")
        .agg(F.count_distinct("kecamatan").alias("subdistricts"))
    )
    measures = {"districts": F.lit(1), "subdistricts": F.col("subdistricts")}
    return sums_on_grid(
        districts, ["tanggal"], {"status_risiko": RISK_LEVELS}, measures
    )


def emergencies(features: DataFrame) -> DataFrame:
    """Return the records at high or critical risk, with the metrics that drive the warning."""
    return features.where(F.col("status_risiko").isin(*EMERGENCY_LEVELS)).select(
        "record_no",
        "kabupaten",
        "kecamatan",
        "tanggal",
        "status_risiko",
        "avg_rainfall",
        "max_rainfall",
        "rolling_avg_7",
        "soil_moisture",
        "elevation",
        "risiko_index",
    )


def alerts_against_floods(
    score_log: DataFrame, threshold: float = ALARM_THRESHOLD
) -> DataFrame:
    """Count cases, alarms and actual floods per model and alert level, including the null level."""
    scores_with_level = score_log.withColumn("level_alert", alert_level(F.col("score")))
    measures = {
        "cases": F.lit(1),
        "flagged": F.col("level_alert").isNotNull() & (F.col("score") >= threshold),
        "floods": F.col("label_banjir") == 1,
    }
    levels = {"level_alert": (*ALERT_SCORE_LIMITS, None)}
    return sums_on_grid(scores_with_level, ["model_name"], levels, measures)
