"""Streaming job that scores feature records with a saved anomaly model."""

from pyspark.sql import DataFrame, SparkSession

from freshet.models.classifiers import AnomalyBooster
from freshet.models.scoring import anomaly_alerts
from freshet.models.store import ModelStore
from freshet.sources.store import Table
from freshet.streaming.job import StreamJob
from freshet.streaming.tables import format_batch_name

_SCORE_SCHEMA = """
    record_no bigint, label_banjir boolean, skor_anomali double, is_anomali boolean,
    level_alert string
"""


class AnomalyScoreStream(StreamJob):
    """Stateless job that appends each complete record's score, flag and alert level once."""

    def __init__(self, spark: SparkSession, folder: str, model_store: ModelStore):
        super().__init__(spark, folder)
        self._model = model_store.load(AnomalyBooster)
        self._scores = Table(spark, f"{folder}/scores", _SCORE_SCHEMA)

    def changes(self, stream: DataFrame) -> DataFrame:
        return anomaly_alerts(self._model, stream).select(*self.result().columns)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._scores.write(batch, format_batch_name(batch_id))

    def result(self) -> DataFrame:
        return self._scores.read()
