"""Convert disaster reports to typed flood events, deduplicated by day and district."""

import logging
from functools import cache

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from freshet.functions.columns import alias_columns
from freshet.functions.dates import parse_day_first, year_month_season
from freshet.functions.numbers import parse_count
from freshet.functions.text import mentions_flood, standard_names
from freshet.operators.picking import first_per_key
from freshet.sources.snapshots import Snapshots

log = logging.getLogger(__name__)

# Maps each output impact column to its source column in the reports.
IMPACT_COLUMNS = {
    "korban_meninggal": "meninggal",
    "korban_hilang": "hilang",
    "korban_terluka": "terluka",
    "rumah_rusak": "rumah_rusak",
    "rumah_terendam": "rumah_terendam",
    "fasum_rusak": "fasum_rusak",
}
EVENT_KEY = ("tanggal", "provinsi", "kabupaten")


def clean_incidents(reports: DataFrame) -> DataFrame:
    """Extract flood events from batch or streaming reports.

    Reports without a valid date are dropped. Only the lowest ``report_no`` per date and location
    is kept, so follow-up reports don't double-count an event.
    """
    return _to_events(_deduplicate_reports(reports))


def publish_incidents(
    reports: DataFrame, snapshots: Snapshots, timestamp: str
) -> DataFrame:
    """Publish flood events as a snapshot and log dropped-row counts observed in the same pass."""
    is_undated = F.col("tanggal").isNull()
    report_count = F.col("reports")
    observation = Observation()
    deduplicated_df = _deduplicate_reports(reports).observe(
        observation,
        F.zeroifnull(F.sum(F.when(is_undated, report_count))).alias("undated"),
        F.zeroifnull(F.sum(F.when(~is_undated, report_count - 1))).alias("repeated"),
    )
    events = snapshots.publish("incidents", _to_events(deduplicated_df), timestamp)
    log.info(
        "flood reports dropped: %(undated)d without a date, %(repeated)d repeats",
        observation.get,
    )
    return events


def _deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Keep the first flood report per date and location. Only the key columns are cleaned here."""
    floods_df = reports.where(mentions_flood(F.col("kejadian")))
    keyed_df = floods_df.select(
        "report_no", *_key_columns(), "kejadian", *IMPACT_COLUMNS.values()
    )
    return first_per_key(keyed_df, EVENT_KEY, ["report_no"], reports=F.count("*"))


def _to_events(deduplicated_df: DataFrame) -> DataFrame:
    return deduplicated_df.where(F.col("tanggal").isNotNull()).select(*_event_columns())


@cache
def _key_columns() -> list[Column]:
    date = parse_day_first(F.col("tanggal_kejadian"))
    return alias_columns({"tanggal": date, **standard_names("kabupaten", "provinsi")})


@cache
def _event_columns() -> list[Column | str]:
    impacts = {
        target: parse_count(F.col(source)) for target, source in IMPACT_COLUMNS.items()
    }
    return [
        "report_no",
        "tanggal",
        *alias_columns(standard_names("kejadian")),
        "kabupaten",
        "provinsi",
        *alias_columns(
            {**impacts, **year_month_season("tanggal"), "terjadi_banjir": True}
        ),
    ]
