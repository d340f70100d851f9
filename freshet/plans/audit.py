"""Audit and quarantine every row dropped during cleaning and loading."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from freshet.cleaning.environment import clean_environment
from freshet.cleaning.incidents import clean_incidents
from freshet.cleaning.weather import (
    SITE,
    count_readings,
    has_position_and_label,
    reading_time,
    filter_valid_readings,
)
from freshet.functions.columns import alias_columns
from freshet.functions.dates import parse_day_first
from freshet.functions.text import mentions_flood
from freshet.operators.combine import constant_rows, lookup_join
from freshet.session import map_concurrently
from freshet.sources.extract import ENVIRONMENT, INCIDENTS, WEATHER, SourceFolder
from freshet.sources.store import Table
from freshet.warehouse.dimensions import select_district_locations, extract_locations
from freshet.warehouse.facts import DROP_REASONS, drop_reason

_FUNNEL_SCHEMA = """
    source_name string, reason string, step_no int, rows_in bigint, rows_dropped bigint,
    rows_out bigint
"""


def audit_drops(sources: SourceFolder, folder: str, timestamp: str) -> DataFrame:
    """Write each source's dropped rows with their ``reason`` and return row counts per check.

    Each dropped row is attributed to the first check that it fails.
    """
    reports = sources.read(INCIDENTS)
    readings = sources.read(WEATHER)
    events = clean_incidents(reports)
    locations = extract_locations(
        events, count_readings(filter_valid_readings(readings), SITE)
    )
    flagged_sources = {
        "incidents": _flag_dropped_reports(reports, events),
        "weather": _flag_dropped_readings(readings),
        "facts": _flag_dropped_records(
            clean_environment(sources.read(ENVIRONMENT)), locations
        ),
    }

    def quarantine_dropped_rows(name: str) -> list[tuple]:
        df, reasons = flagged_sources[name]
        observation = Observation()
        counts = {reason: F.count_if(F.col("reason") == reason) for reason in reasons}
        observed = df.observe(
            observation, F.count("*").alias("rows"), *alias_columns(counts)
        )
        Table(sources.spark, f"{folder}/{name}").write(
            observed.dropna(subset="reason"), timestamp
        )
        return [(name, *step) for step in _build_funnel_rows(observation.get, reasons)]

    funnels = map_concurrently(sources.spark, quarantine_dropped_rows, flagged_sources)
    return constant_rows(
        sources.spark, [step for steps in funnels for step in steps], _FUNNEL_SCHEMA
    )


def _flag_dropped_reports(
    reports: DataFrame, events: DataFrame
) -> tuple[DataFrame, Sequence[str]]:
    retained_ids = events.select("report_no", F.lit(True).alias("is_kept"))
    drop_rules = {
        "not_flood": ~mentions_flood(F.col("kejadian")),
        "bad_date": parse_day_first(F.col("tanggal_kejadian")).isNull(),
        "duplicate": F.col("is_kept").isNull(),
    }
    joined = reports.join(retained_ids, "report_no", "left")
    return joined.withColumn("reason", _first_failure(drop_rules)).drop(
        "is_kept"
    ), list(drop_rules)


def _flag_dropped_readings(readings: DataFrame) -> tuple[DataFrame, Sequence[str]]:
    drop_rules = {
        "bad_time": reading_time().isNull(),
        "missing_key": ~has_position_and_label(),
    }
    return readings.withColumn("reason", _first_failure(drop_rules)), list(drop_rules)


def _flag_dropped_records(
    records: DataFrame, locations: DataFrame
) -> tuple[DataFrame, Sequence[str]]:
    districts = select_district_locations(locations).select("kabupaten", "provinsi")
    joined = lookup_join(records, districts, ["kabupaten"])
    return joined.withColumn("reason", drop_reason(F.col("provinsi"))), DROP_REASONS


def _first_failure(drop_rules: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *[F.when(condition, reason) for reason, condition in drop_rules.items()]
    )


def _build_funnel_rows(
    counts: Mapping[str, int], reasons: Sequence[str]
) -> Iterator[tuple]:
    rows_in = counts["rows"]
    for step_no, reason in enumerate(reasons, start=1):
        rows_out = rows_in - counts[reason]
        yield reason, step_no, rows_in, counts[reason], rows_out
        rows_in = rows_out
