"""Streaming job that updates rainfall lags and rolling means from monthly records."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from freshet.cleaning.environment import SUBDISTRICT, clean_environment
from freshet.cleaning.features import (
    MAX_LOOKBACK_ROWS,
    RAIN_FEATURES,
    rain_features,
    group_by_subdistrict,
)
from freshet.functions.columns import nulls_last
from freshet.operators.combine import union_all
from freshet.sources.extract import ENVIRONMENT, select_source_columns
from freshet.sources.workspace import checkpoint_to_shared_folder
from freshet.streaming.job import StreamJob
from freshet.streaming.tables import BatchLog, UpsertTable, hash_partition

_RECORD_SCHEMA = """
    record_no bigint, kabupaten string, kecamatan string, tahun int, bulan int, avg_rainfall double
"""
_FEATURE_SCHEMA = ", ".join(
    [_RECORD_SCHEMA, *[f"{name} double" for name in RAIN_FEATURES]]
)
_SERIES_SCHEMA = (
    "kabupaten string, kecamatan string, years array<struct<tahun: int, size: bigint>>"
)
_SERIES_YEAR = (*SUBDISTRICT, "tahun")


class RainFeatureStream(StreamJob):
    """Upserts features for each new record and for the rows whose lookback window includes it.

    Late data can fall anywhere in a time series, so the full history is retained. It is stored in
    a table because per-key state would require a very long series to fit in a single task. Record
    counts are tracked per series and year, so each micro-batch reads only the years within lookback
    distance of its new records.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        year = F.col("tahun")
        bucket = hash_partition(*SUBDISTRICT)
        self._records = BatchLog(spark, f"{folder}/records", _RECORD_SCHEMA, year)
        self._series = UpsertTable(
            spark, f"{folder}/series", _SERIES_SCHEMA, SUBDISTRICT, bucket
        )
        self._features = UpsertTable(
            spark, f"{folder}/features", _FEATURE_SCHEMA, ["record_no"], year
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        cleaned_df = clean_environment(select_source_columns(stream, ENVIRONMENT))
        return cleaned_df.select(
            "record_no", *SUBDISTRICT, "tahun", "bulan", "avg_rainfall"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        def build_feature_columns(window: WindowSpec) -> dict[str, Column]:
            latest_batch_id = F.max("batch_id").over(
                window.rowsBetween(-MAX_LOOKBACK_ROWS, 0)
            )
            return {**rain_features(window), "is_revised": latest_batch_id == batch_id}

        year_counts = self._count_years(self._records.append(batch, batch_id), batch_id)
        records = checkpoint_to_shared_folder(
            self._records.groups_of(
                _get_affected_years(year_counts), _SERIES_YEAR, batch_id
            )
        )
        features = group_by_subdistrict(records).with_neighbours(
            records, build_feature_columns, back=MAX_LOOKBACK_ROWS
        )
        self._features.upsert(
            features.where("is_revised").drop("is_revised", "batch_id"), batch_id
        )

    def result(self) -> DataFrame:
        return self._features.read()

    def _count_years(self, new_records: DataFrame, batch_id: int) -> DataFrame:
        """Update and return the affected series' yearly counts, flagging years with new records."""
        existing_series = self._series.groups_of(new_records, SUBDISTRICT, batch_id - 1)
        previous_counts = existing_series.select(*SUBDISTRICT, F.inline("years"))
        increments = new_records.select(
            *_SERIES_YEAR, F.lit(1).alias("size"), "batch_id"
        )
        year_counts = checkpoint_to_shared_folder(
            union_all([previous_counts, increments])
            .groupBy(*_SERIES_YEAR)
            .agg(F.sum("size").alias("size"), (F.count("batch_id") > 0).alias("is_new"))
        )
        years_array = F.collect_list(F.struct("tahun", "size")).alias("years")
        self._series.upsert(
            year_counts.groupBy(*SUBDISTRICT).agg(years_array), batch_id
        )
        return year_counts


def _get_affected_years(year_counts: DataFrame) -> DataFrame:
    """Return each series' years with new records, plus years within lookback distance of them."""
    year_window = Window.partitionBy(*SUBDISTRICT).orderBy(*nulls_last("tahun"))
    forward_window = year_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    is_new, end = F.col("is_new"), F.col("end")
    start = end - F.col("size")
    rows_since_new = start - F.max(F.when(is_new, end)).over(year_window)
    rows_until_new = F.min(F.when(is_new, start)).over(forward_window) - end
    return (
        year_counts.withColumn("end", F.sum("size").over(year_window))
        .withColumn("records_between", F.least(rows_since_new, rows_until_new))
        .where(F.col("records_between") < MAX_LOOKBACK_ROWS)
    )
