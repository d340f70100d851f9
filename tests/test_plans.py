"""Test the end-to-end jobs. Ensembles are kept small to reduce training time."""

from dataclasses import replace
from datetime import date

import pytest

from freshet.cleaning.duckdb_sql import CLEAN_ENVIRONMENT
from freshet.models.duckdb_sql import RISK_EXAMPLES
from freshet.models.examples import WEATHER_FEATURES
from freshet.plans import queries
from freshet.plans.audit import audit_drops
from freshet.sources.extract import SourceFolder
from freshet.sources.store import Table
from freshet.warehouse.schema import FACT_FLOOD
from tests.rows import reading, record, report
from tests.support import assert_same_rows, write_tables

RUN_TIMESTAMP = "20240101_0000"


def test_audit_stores_dropped_rows_with_first_rejection_reason(spark, tmp_path):
    reports = [report(1), report(2), report(3, kejadian=None, tanggal_kejadian="-")]
    sources = SourceFolder(
        spark, write_tables(tmp_path / "in", incident_reports=reports)
    )
    audit_drops(sources, f"{tmp_path}/dropped", RUN_TIMESTAMP)
    dropped_df = Table(spark, f"{tmp_path}/dropped/incidents").read()
    assert_same_rows(
        dropped_df.select("report_no", "reason"), [(2, "duplicate"), (3, "not_flood")]
    )
