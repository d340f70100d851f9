"""Streaming warnings for villages whose daily rainfall exceeds the high or critical threshold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.cleaning.weather import (
    DECIMALS,
    VILLAGE,
    clean_readings,
    reading_time,
    filter_valid_readings,
)
from freshet.domain import RISK_RAIN_LIMITS
from freshet.functions.columns import explode_rows
from freshet.functions.numbers import finite_or_null, round_half_even
from freshet.functions.text import standard_names
from freshet.operators.ordered import OrderedGroups
from freshet.operators.picking import first_per_key
from freshet.operators.sieve import Sieve
from freshet.sources.schemas import SCHEMAS
from freshet.sources.workspace import checkpoint_to_shared_folder
from freshet.streaming.job import StreamJob
from freshet.streaming.tables import (
    COMPACTION_THRESHOLD,
    BatchLog,
    UpsertTable,
    month_partition,
)

# A level is reached once daily rainfall exceeds the upper bound of the level below it.
WARNING_THRESHOLDS = {
    "tinggi": RISK_RAIN_LIMITS["sedang"],
    "kritis": RISK_RAIN_LIMITS["tinggi"],
}
STALE_AFTER_HOURS = 24

_VILLAGE_DAY = ("tanggal", *VILLAGE)
_READING_SCHEMA = f"{SCHEMAS['weather_readings']}, tanggal date"
_LOG_SCHEMA = """
    provinsi string, kota_kabupaten string, kecamatan string, kelurahan_desa string, tanggal date,
    status_risiko string, raised_at timestamp_ntz, rain_mm double
"""


class RainWarningStream(StreamJob):
    """Tracks cumulative rainfall per village-day, ordering readings by arrival time.

    Exact duplicates count once, and readings that arrive more than a day late are dropped. Readings
    with positive rainfall are stored in a table partitioned by day, so each micro-batch reads only
    the days it has rainfall for. Duplicates and skewed village keys are reduced before any shuffle.

    Warnings are logged immediately. A warning is rewritten only as a correction, when a later
    batch contains readings received at or before the time it was raised.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        super().__init__(spark, folder)
        day = F.unix_date("tanggal")
        key = [*_VILLAGE_DAY, "status_risiko"]
        self._wet = BatchLog(
            spark,
            f"{folder}/wet_readings",
            _READING_SCHEMA,
            day,
            compact_after=compact_after,
        )
        self._log = UpsertTable(
            spark,
            f"{folder}/log",
            _LOG_SCHEMA,
            key,
            month_partition("tanggal"),
            compact_after,
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        deadline = reading_time() + F.expr(f"INTERVAL {STALE_AFTER_HOURS} HOURS")
        rain_readings = stream.where(finite_or_null(F.col("curah_hujan_mm")) > 0)
        return filter_valid_readings(rain_readings).where(
            F.col("received_at") <= deadline
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        readings = self._wet.partitions_of(self._wet.append(batch, batch_id), batch_id)
        self._log.upsert(
            _get_batch_warnings(batch_id, _filter_candidate_readings(readings)),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._log.read()


def _filter_candidate_readings(readings: DataFrame) -> DataFrame:
    """Prefilter to village-days that may exceed a threshold, shuffling only hashes and sums.

    Rainfall is positive, so duplicates and hash collisions only inflate sums; no warning is missed.
    """
    village_day_hash = F.xxhash64("tanggal", *standard_names(*VILLAGE).values())
    totals = readings.groupBy(village_day_hash.alias("key")).agg(
        F.sum("curah_hujan_mm").alias("rain")
    )
    candidate_filter = Sieve(
        totals.where(F.col("rain") >= min(WARNING_THRESHOLDS.values())), F.col("key")
    )
    keyed_readings = readings.withColumn("key", village_day_hash)
    candidates, _ = candidate_filter.split(keyed_readings, F.col("key"))
    return checkpoint_to_shared_folder(candidates.drop("key"))


def _get_batch_warnings(batch_id: int, readings: DataFrame) -> DataFrame:
    """Return each threshold's first crossing if its total includes a reading new in this batch."""
    is_new = (F.min("batch_id") == batch_id).alias("is_new")
    deduplicated_df = readings.groupBy(*readings.drop("batch_id").columns).agg(is_new)
    rain_by_arrival = (
        clean_readings(deduplicated_df)
        .groupBy(*_VILLAGE_DAY, "received_at")
        .agg(F.sum("curah_hujan_mm").alias("rain"), F.count_if("is_new").alias("new"))
    )
    ordered_groups = OrderedGroups(
        clean_readings(readings), _VILLAGE_DAY, ["received_at"]
    )
    running_totals = ordered_groups.running_totals(
        rain_by_arrival, {"rain_so_far": F.col("rain"), "new_so_far": F.col("new")}
    )
    exceedances = running_totals.select(
        *VILLAGE,
        "tanggal",
        explode_rows(
            {"status_risiko": level, "limit_mm": mm}
            for level, mm in WARNING_THRESHOLDS.items()
        ),
        F.col("received_at").alias("raised_at"),
        round_half_even(F.col("rain_so_far"), DECIMALS).alias("rain_mm"),
        "new_so_far",
    ).where(F.col("rain_mm") > F.col("limit_mm"))
    first_exceedances = first_per_key(
        exceedances, [*_VILLAGE_DAY, "status_risiko"], ["raised_at"]
    )
    return first_exceedances.where(F.col("new_so_far") > 0).drop(
        "limit_mm", "new_so_far"
    )
