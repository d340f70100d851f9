"""Streaming job that aggregates readings into the daily weather table."""

from pyspark.sql import DataFrame, SparkSession

from freshet.cleaning.weather import DAY_KEY, aggregate_daily_weather
from freshet.streaming.job import StreamJob
from freshet.streaming.tables import UpsertTable, month_partition

_DAILY_SCHEMA = """
    provinsi string, kota_kabupaten string, kecamatan string, kelurahan_desa string,
    latitude double, longitude double, tanggal date, label_banjir boolean, suhu_celcius double,
    kelembapan_persen double, curah_hujan_mm double, kecepatan_angin_kmh double,
    kondisi_cuaca string, tahun int, bulan int, musim string
"""


class DailyWeatherStream(StreamJob):
    """Runs the batch roll-up as a stateful aggregation and upserts the days that change.

    No watermark is set, because a reading must update its day however late it arrives. The state
    store holds one small row per village-day and uses RocksDB under the recommended settings.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        month = month_partition("tanggal")
        self._days = UpsertTable(spark, f"{folder}/days", _DAILY_SCHEMA, DAY_KEY, month)

    def changes(self, stream: DataFrame) -> DataFrame:
        return aggregate_daily_weather(stream)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._days.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self._days.read()
