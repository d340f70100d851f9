"""Test report parameters, and samples and estimates that have no exact SQL reference."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from freshet.cleaning import duckdb_sql
from freshet.cleaning.weather import filter_valid_readings
from freshet.evaluation.queries import approx_roc_auc, ranking_metrics
from freshet.evaluation.scores import estimate_auc, compute_ranking_metrics
from freshet.reports import estimates, queries
from freshet.sources.store import Table
from tests.rows import reading, record, report
from tests.support import (
    assert_same_rows,
    create_df,
    pairwise_auc,
    run_sql,
    settings,
    collect_tuples,
)


def assert_approx_quantile(estimate, values, quantile):
    values = np.array(values)
    assert estimate in values
    assert (values < estimate).mean() <= quantile + 0.01
    assert (values <= estimate).mean() >= quantile - 0.01


def test_district_medians_are_within_rank_error(spark, medium_dir):
    by_district = (
        run_sql(duckdb_sql.CLEAN_ENVIRONMENT, medium_dir)
        .to_pandas()
        .groupby("kabupaten")
    )
    profiles = queries.approx_district_profile(spark, medium_dir).collect()
    assert {
        row.kabupaten: row.records for row in profiles
    } == by_district.size().to_dict()
    for row in profiles:
        for measure in ("elevation", "slope", "ndvi", "soil_moisture"):
            assert_approx_quantile(
                row[measure],
                by_district.get_group(row.kabupaten)[measure].dropna(),
                0.5,
            )


def test_rain_quartiles_are_within_rank_error(spark, odd_dir):
    rain_by_group = defaultdict(list)
    for day in run_sql(duckdb_sql.DAILY_WEATHER, odd_dir).to_pylist():
        rain_by_group[day["provinsi"], day["label_banjir"]].append(
            day["curah_hujan_mm"]
        )
    for row in queries.approx_rain_quartiles(spark, odd_dir).collect():
        values = rain_by_group.pop((row.provinsi, row.label_banjir))
        assert (row.daily_rows, row.min_rain, row.max_rain) == (
            len(values),
            min(values),
            max(values),
        )
        for estimate, quantile in (
            (row.q1, 0.25),
            (row.median_rain, 0.5),
            (row.q3, 0.75),
        ):
            assert_approx_quantile(estimate, values, quantile)
    assert not rain_by_group


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_distinct_location_counts_are_exact_at_low_cardinality(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    exact_sql = f"""
        SELECT date_trunc('month', tanggal)::DATE AS month_start, count(*),
               count(DISTINCT (provinsi, kota_kabupaten)), count(DISTINCT village),
               count(DISTINCT village) FILTER (label_banjir)
        FROM (SELECT *, [provinsi, kota_kabupaten, kecamatan, kelurahan_desa] AS village
              FROM ({duckdb_sql.clean_readings_sql()}))
        WHERE list_count(village) = 4
        GROUP BY ROLLUP (month_start)
    """
    assert_same_rows(
        queries.approx_distinct_places(spark, data_dir),
        collect_tuples(run_sql(exact_sql, data_dir)),
    )


def test_distinct_location_counts_are_within_five_percent_at_high_cardinality(spark):
    readings_df = spark.range(120_000).selectExpr(
        "'P' AS provinsi",
        "concat('K', id % 20000) AS kota_kabupaten",
        "'C' AS kecamatan",
        "concat(if(id < 60000, 'd', 'D'), id % 60000) AS kelurahan_desa",
        "DATE '2024-01-05' AS tanggal",
        "int(id % 2) AS label_banjir",
    )
    totals = (
        estimates.reporting_places(readings_df).where(F.isnull("month_start")).first()
    )
    assert totals[1:] == pytest.approx((120_000, 20_000, 60_000, 30_000), rel=0.05)
    duplicated_df = readings_df.withColumn(
        "kelurahan_desa", F.upper("kelurahan_desa")
    ).union(readings_df)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        totals_with_duplicates = (
            estimates.reporting_places(duplicated_df)
            .where(F.isnull("month_start"))
            .first()
        )
    assert totals_with_duplicates[2:] == totals[2:]


def test_exact_and_approx_auc_handle_tightly_clustered_scores(spark, tiny_blocks):
    rng = random.Random(2)
    labels = [rng.random() < 0.3 for _ in range(4000)]
    examples = [
        (label, 0.5 + 1e-12 * round(rng.gauss(label, 1), 1)) for label in labels
    ]
    scored_df = create_df(spark, examples, "label_banjir boolean, score double")
    expected = pairwise_auc(examples)
    assert compute_ranking_metrics(scored_df).first().roc_auc == pytest.approx(expected)
    assert estimate_auc(scored_df, []).first().roc_auc == pytest.approx(
        expected, abs=0.0012
    )


def test_approx_auc_is_close_to_exact_auc_on_edge_case_logs(spark, odd_dir):
    exact_by_model = {
        row.model_name: row for row in ranking_metrics(spark, odd_dir).collect()
    }
    for row in approx_roc_auc(spark, odd_dir).collect():
        assert row == pytest.approx(exact_by_model.pop(row.model_name)[:4], abs=0.0012)
    assert not exact_by_model


def test_overall_location_count_is_as_accurate_as_monthly_count(spark):
    reading_df = filter_valid_readings(
        create_df(spark, [reading(kecamatan="Satu")], "weather_readings")
    )
    villages = F.sequence(F.lit(1), F.lit(15_000)).cast("array<string>")
    counts_df = estimates.reporting_places(
        reading_df.withColumn("kelurahan_desa", F.explode(villages))
    )
    assert collect_tuples(counts_df.select("villages")) == [(15_000,)] * 2
