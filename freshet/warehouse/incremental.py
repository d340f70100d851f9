"""Incremental, insert-only monthly loads of the weather dimension."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.cleaning.weather import aggregate_daily_weather
from freshet.operators.combine import null_safe_anti_join
from freshet.sources.store import Table
from freshet.sources.workspace import materialize
from freshet.warehouse.dimensions import select_location_weather
from freshet.warehouse.schema import LOCATION_KEY, WEATHER_MEASURES

log = logging.getLogger(__name__)

WEATHER_HISTORY_SCHEMA = """
    tanggal date, provinsi string, kabupaten string, kecamatan string, suhu_celcius double,
    kelembapan_persen double, curah_hujan_mm double, kecepatan_angin double, kondisi_cuaca string,
    load_month date
"""
_KEY = ("tanggal", *LOCATION_KEY)


class MonthlyWeatherLoads:
    """Raw readings split into batches by the calendar month in which they were received.

    Each batch is aggregated from its own readings only. All batches are prepared in one pass, so
    a multi-month backfill doesn't rescan the readings for each month.
    """

    def __init__(self, readings: DataFrame):
        batched = readings.withColumn(
            "load_month", F.trunc(F.to_date("received_at"), "month")
        )
        weather = select_location_weather(
            aggregate_daily_weather(batched, ["load_month"]), "load_month"
        )
        columns = [*_KEY, *WEATHER_MEASURES, "kondisi_cuaca", "load_month"]
        self._rows = materialize(weather.select(*columns), partition_by=["load_month"])
        date_ranges = self._rows.groupBy("load_month").agg(
            F.min("tanggal"), F.max("tanggal")
        )
        self._spans = {
            month: (start, end) for month, start, end in date_ranges.collect()
        }

    @property
    def months(self) -> list[date]:
        """The first day of each month that has rows to load, oldest first."""
        return sorted(self._spans)

    def load(self, month: date, table: Table) -> int:
        """Append a month's rows with a new (date, location) key and return the inserted count."""
        incoming = self._rows.where(F.col("load_month") == month)
        existing = table.read().where(F.col("tanggal").between(*self._spans[month]))
        inserted = table.append(null_safe_anti_join(incoming, existing, _KEY))
        log.info("weather load of %s: %d rows inserted", f"{month:%Y-%m}", inserted)
        return inserted
