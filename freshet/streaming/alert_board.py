"""Streaming job that aggregates anomaly scores into alert level counts per district."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.domain import ALERT_SCORE_LIMITS
from freshet.functions.columns import alias_columns
from freshet.functions.levels import alert_level
from freshet.functions.numbers import is_probability
from freshet.sources.workspace import checkpoint_to_shared_folder
from freshet.streaming.job import StreamJob
from freshet.streaming.tables import BatchLog, UpsertTable, hash_partition

RECORDS_PER_RANGE = 1_000_000

_LEVEL_COUNTS = {f"{level.lower()}_count": level for level in ALERT_SCORE_LIMITS}
_COUNT_COLUMNS = ("scored_records", *_LEVEL_COUNTS)
_DISTRICT_RANGE_KEYS = ("kabupaten", "range_no")
_RECORD_SCHEMA = "record_no bigint, kabupaten string, range_no bigint"
_BOARD_SCHEMA = f"kabupaten string, {', '.join(f'{n} bigint' for n in _COUNT_COLUMNS)}, max_score double"


class AlertBoardStream(StreamJob):
    """Keeps each record's latest valid score in state and re-aggregates the affected districts.

    ``records`` are the cleaned monthly records, used to look up each score's district. They are
    written once per ``edition``; a later edition may add records. Records and scores are
    range-partitioned by record number, with a subtotal per district and range. Each micro-batch
    therefore reads only the ranges it has scores for and reuses the subtotals of the rest.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        records: DataFrame,
        edition: str = "first",
        records_per_range: int = RECORDS_PER_RANGE,
    ):
        super().__init__(spark, folder)
        self._range = F.expr(f"record_no div {records_per_range}")
        self._records = records.select(
            "record_no", "kabupaten", self._range.alias("range_no")
        )
        self._districts = BatchLog(
            spark, f"{folder}/records-{edition}", _RECORD_SCHEMA, self._range
        )
        score_schema = f"{_RECORD_SCHEMA}, skor_anomali double"
        subtotal_schema = f"range_no bigint, {_BOARD_SCHEMA}"
        bucket = hash_partition("kabupaten")
        self._scores = UpsertTable(
            spark, f"{folder}/scores", score_schema, ["record_no"], self._range
        )
        self._subtotals = UpsertTable(
            spark, f"{folder}/ranges", subtotal_schema, _DISTRICT_RANGE_KEYS, bucket
        )
        self._board = UpsertTable(
            spark, f"{folder}/board", _BOARD_SCHEMA, ["kabupaten"], bucket
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        valid_scores = stream.where(
            is_probability(F.col("skor_anomali")) & F.col("record_no").isNotNull()
        )
        latest_score = F.max_by("skor_anomali", F.struct("scored_at", "delivery_id"))
        return valid_scores.groupBy("record_no").agg(latest_score.alias("skor_anomali"))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if not self._districts.has_batch(0):
            self._districts.append(self._records.dropna(), 0)
        new_scores = checkpoint_to_shared_folder(batch)
        scores_with_district = new_scores.join(
            self._districts.partitions_of(new_scores, 0), "record_no"
        )
        upserted_scores = self._scores.upsert(scores_with_district, batch_id)
        scores = self._scores.groups_of(upserted_scores, _DISTRICT_RANGE_KEYS, batch_id)
        upserted_subtotals = self._subtotals.upsert(_count_levels(scores), batch_id)
        subtotals = self._subtotals.groups_of(
            upserted_subtotals, ["kabupaten"], batch_id
        )
        aggregates = {name: F.sum(name) for name in _COUNT_COLUMNS} | {
            "max_score": F.max("max_score")
        }
        self._board.upsert(
            subtotals.groupBy("kabupaten").agg(*alias_columns(aggregates)), batch_id
        )

    def result(self) -> DataFrame:
        return self._board.read()


def _count_levels(scores: DataFrame) -> DataFrame:
    level = alert_level(F.col("skor_anomali"))
    return scores.groupBy(*_DISTRICT_RANGE_KEYS).agg(
        F.count("*").alias("scored_records"),
        *alias_columns(
            {
                column: F.count_if(level == name)
                for column, name in _LEVEL_COUNTS.items()
            }
        ),
        F.max("skor_anomali").alias("max_score"),
    )
