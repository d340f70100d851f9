"""Streaming job that aggregates incident reports into monthly flood totals per district."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.cleaning.incidents import EVENT_KEY, IMPACT_COLUMNS, clean_incidents
from freshet.streaming.job import StreamJob
from freshet.streaming.tables import UpsertTable
from freshet.warehouse.facts import DISTRICT_MONTH, impacts_by_month

_DISTRICT_MONTH_SCHEMA = "kabupaten string, tahun int, bulan int"
_EVENT_SCHEMA = ", ".join(
    [
        _DISTRICT_MONTH_SCHEMA,
        "tanggal date, provinsi string",
        *[f"{n} int" for n in IMPACT_COLUMNS],
    ]
)
_TOTALS_SCHEMA = ", ".join(
    [
        _DISTRICT_MONTH_SCHEMA,
        *[f"{name} bigint" for name in ("flood_events", *IMPACT_COLUMNS)],
    ]
)


class MonthlyImpactStream(StreamJob):
    """Keeps each event's first report in state and recomputes totals for the affected months.

    If the first report arrives after a follow-up, it replaces the follow-up. Events are
    partitioned by year, so each micro-batch reads only the years it has reports for.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        year = F.col("tahun")
        self._events = UpsertTable(
            spark, f"{folder}/events", _EVENT_SCHEMA, EVENT_KEY, year
        )
        self._totals = UpsertTable(
            spark, f"{folder}/months", _TOTALS_SCHEMA, DISTRICT_MONTH, year
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return clean_incidents(stream).select(
            *DISTRICT_MONTH, "tanggal", "provinsi", *IMPACT_COLUMNS
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        upserted_events = self._events.upsert(batch, batch_id)
        events = self._events.groups_of(upserted_events, DISTRICT_MONTH, batch_id)
        self._totals.upsert(impacts_by_month(events), batch_id)

    def result(self) -> DataFrame:
        return self._totals.read()
