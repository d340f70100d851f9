"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from freshet.cleaning.duckdb_sql import CLEAN_ENVIRONMENT
from freshet.cli import main
from freshet.models.duckdb_sql import LABELLED_WINDOWS, RISK_EXAMPLES
from freshet.reports.duckdb_sql import COUNTS_BY_SEASON_AND_RISK
from freshet.warehouse.schema import FACT_FLOOD
from tests.rows import delivery, reading, record, report


def test_run_fails_before_writing_when_sources_are_missing(spark, tmp_path, caplog):
    assert (
        main(["run", "--sources", str(tmp_path), "--output", str(tmp_path / "out")])
        == 1
    )
    assert "environment_monthly.parquet" in caplog.text
    assert "weather_readings.parquet" in caplog.text
    assert not (tmp_path / "out").exists()
