"""Test streaming jobs against their batch equivalents, restarting before each input file."""

import random
from datetime import date, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from freshet.cleaning.duckdb_sql import DAILY_WEATHER, FEATURES
from freshet.sources.schemas import SCHEMAS
from freshet.sources.store import Table, partition_number
from freshet.streaming import tables
from freshet.streaming.alert_board import AlertBoardStream
from freshet.streaming.impacts import MonthlyImpactStream
from freshet.streaming.job import read_parquet_stream
from freshet.streaming.rain_features import RainFeatureStream
from freshet.streaming.rain_warnings import RainWarningStream
from freshet.streaming.tables import UpsertTable
from freshet.streaming.weather import DailyWeatherStream
from freshet.warehouse.duckdb_sql import MONTHLY_IMPACTS
from tests.odd_tables import generate_edge_case_tables
from tests.rows import delivery, reading, record, report
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_tuples,
)


class StreamHarness:
    """Feed one table's Parquet files to a streaming job that is recreated for each run."""

    def __init__(self, spark, base_dir, table_name, job_factory):
        self._inbox = base_dir / "inbox"
        self._inbox.mkdir()
        self._schema = SCHEMAS[table_name]
        self._stream = read_parquet_stream(spark, str(self._inbox), self._schema)
        self.new_job = partial(job_factory, spark, str(base_dir / "job"))

    def deliver(self, rows, job=None):
        file_name = f"{len(list(self._inbox.iterdir()))}.parquet"
        pq.write_table(create_arrow_table(rows, self._schema), self._inbox / file_name)
        (job or self.new_job()).catch_up(self._stream)
        return self.new_job().result()


@pytest.mark.parametrize(
    "table, job_type, sql",
    [
        ("weather_readings", DailyWeatherStream, DAILY_WEATHER),
        ("incident_reports", MonthlyImpactStream, MONTHLY_IMPACTS),
        ("environment_monthly", RainFeatureStream, FEATURES),
    ],
    ids=["weather", "impacts", "rain_features"],
)
def test_out_of_order_input_and_batch_replay_do_not_change_result(
    spark, tmp_path, odd_dir, tiny_blocks, table, job_type, sql
):
    rows = generate_edge_case_tables()[table]
    random.Random(0).shuffle(rows)
    harness = StreamHarness(spark, tmp_path, table, job_type)
    harness.deliver(rows[:100])

    failing_job = harness.new_job()
    original_store = failing_job.store

    def store_and_crash(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise RuntimeError("stopped before the progress was recorded")

    failing_job.store = store_and_crash
    with pytest.raises(StreamingQueryException):
        harness.deliver(rows[100:-5], failing_job)

    result_df = harness.deliver(rows[-5:])
    assert_matches_sql(
        result_df.toArrow(),
        f"SELECT {', '.join(result_df.columns)} FROM ({sql})",
        odd_dir,
    )


def test_late_arriving_first_report_replaces_its_follow_up(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "incident_reports", MonthlyImpactStream)
    assert harness.deliver([report(9, kejadian="Gempa")]).isEmpty()
    harness.deliver(
        [
            report(5, meninggal="7"),
            report(6, tanggal_kejadian="6/1/2024", meninggal="1"),
        ]
    )
    totals_df = harness.deliver([report(2, meninggal="3")])
    assert collect_tuples(totals_df.select("flood_events", "korban_meninggal")) == [
        (2, 4)
    ]


def test_rain_warnings_are_raised_once_when_threshold_is_crossed(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "weather_readings", RainWarningStream)
    early_reading = reading("2024-01-01 03:00:00", curah_hujan_mm=50.0)
    noon = datetime(2024, 1, 1, 12)
    deadline = datetime(2024, 1, 2, 15)

    def process_readings(*readings):
        return harness.deliver(readings).select("status_risiko", "raised_at", "rain_mm")

    assert process_readings(early_reading, early_reading).isEmpty()
    first_df = process_readings(
        early_reading, reading(str(noon), kelurahan_desa="DESA")
    )
    assert collect_tuples(first_df) == [("tinggi", noon, 51.0)]
    final_df = process_readings(
        reading("2024-01-01 09:00:00", received_at=noon, curah_hujan_mm=2.0),
        reading("2024-01-01 14:59:59", received_at=deadline, curah_hujan_mm=500.0),
        reading("2024-01-01 15:00:00", received_at=deadline, curah_hujan_mm=60.0),
    )
    assert_same_rows(final_df, [("tinggi", noon, 53.0), ("kritis", deadline, 113.0)])


def test_crossing_both_thresholds_logs_each_warning_once(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "weather_readings", RainWarningStream)
    harness.deliver([reading(curah_hujan_mm=120.0)])
    harness.deliver([reading(curah_hujan_mm=120.0), reading("2024-01-01 06:00:00")])
    log_df = spark.read.option("recursiveFileLookup", True).parquet(
        f"{tmp_path}/job/log"
    )
    actual_df = log_df.select("tanggal", "status_risiko", "rain_mm")
    assert_same_rows(
        actual_df, [(date(2024, 1, 1), level, 120.0) for level in ("tinggi", "kritis")]
    )


def test_superseded_score_is_removed_from_alert_board(spark, tmp_path):
    districts = [(1, "Hulu"), (2, "Hulu"), (3, "Hilir"), (4, None)]
    records_df = create_df(spark, districts, "record_no bigint, kabupaten string")
    job_factory = partial(AlertBoardStream, records=records_df, records_per_range=2)
    harness = StreamHarness(spark, tmp_path, "score_deliveries", job_factory)

    def process_scores(*scores):
        return harness.deliver(
            [delivery(*metadata, skor_anomali=score) for *metadata, score in scores]
        )

    first_df = process_scores(
        (1, 1, 5, 0.9), (2, 2, 5, 0.3), (3, 3, 5, 0.0), (4, 4, 5, 1.0), (5, 9, 5, 1.0)
    )
    assert_same_rows(
        first_df, [("Hulu", 2, 1, 0, 0, 1, 0.9), ("Hilir", 1, 0, 0, 0, 0, 0.0)]
    )
    second_df = process_scores((6, 1, 5, 0.5), (7, 1, 4, 0.99), (8, 1, 9, 1.5))
    assert_same_rows(
        second_df, [("Hulu", 2, 1, 1, 0, 0, 0.5), ("Hilir", 1, 0, 0, 0, 0, 0.0)]
    )


def test_batch_replay_after_compaction_preserves_warnings(spark, tmp_path):
    job = RainWarningStream(spark, str(tmp_path), compact_after=1)

    def process_batch(batch_id, hour, days):
        rows = [
            reading(f"2024-01-{day:02} {hour}:00:00", curah_hujan_mm=60.0)
            for day in days
        ]
        job.store(job.changes(create_df(spark, rows, "weather_readings")), batch_id)

    process_batch(0, 10, [1])
    for _ in range(2):
        process_batch(1, 11, range(1, 11))
    expected = [(day, "tinggi") for day in range(1, 11)] + [(1, "kritis")]
    assert_same_rows(job.result().select(F.day("tanggal"), "status_risiko"), expected)


def test_compaction_rewrites_only_partitions_over_threshold(spark, tmp_path):
    schema = "key int, value int"
    table = UpsertTable(
        spark, str(tmp_path), schema, ["key"], F.col("key"), compact_after=2
    )
    batches = {0: [(1, 0), (2, 0), (None, 0)], 1: [(1, 1), (None, 1)], 2: [(1, 2)]}
    for batch_id in (0, 1, 2, 2):
        table.upsert(create_df(spark, batches[batch_id], schema), batch_id)
    assert_same_rows(table.read(), [(1, 2), (2, 0), (None, 1)])
    folders = [path.split("/")[-3:-1] for path in table.read().inputFiles()]
    actual = sorted((partition_number(name), parent) for parent, name in folders)
    assert actual == [(0, "added"), (0, "added"), (1, "compacted"), (2, "added")]


def test_late_month_reads_only_nearby_years_without_listing_partitions(
    spark, tmp_path, monkeypatch
):
    job = RainFeatureStream(spark, str(tmp_path))
    years_read = set()
    read_folders = tables.read_folders

    def process_batch(batch_id, rows):
        job.store(job.changes(create_df(spark, rows, "environment_monthly")), batch_id)

    def read_folders_spy(session, folders, schema):
        years_read.update(
            partition_number(folder) for folder in folders if "/records/" in folder
        )
        return read_folders(session, folders, schema)

    process_batch(
        0, [record(n, tahun=2000 + n // 12, bulan=1 + n % 12) for n in range(240)]
    )
    with monkeypatch.context() as patch:
        patch.setattr(tables, "read_folders", read_folders_spy)
        patch.delattr(Table, "parts")
        process_batch(1, [record(999, tahun=2010, bulan=12, avg_rainfall=44.0)])
    assert years_read == {2008, 2009, 2010, 2011, 2012}
    assert_same_rows(
        job.result().groupBy("rolling_avg_14").count(), [(30.0, 227), (31.0, 14)]
    )


def test_state_store_uses_rocksdb(spark, tmp_path):
    StreamHarness(spark, tmp_path, "weather_readings", DailyWeatherStream).deliver(
        [reading()]
    )
    assert list((tmp_path / "job/checkpoint/state").rglob("*.changelog"))
