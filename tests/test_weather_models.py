"""Test that weather models avoid redundant work per reading and day. All data is synthetic."""

import pytest

from freshet.models import descent, queries, training
from freshet.models.classifiers import AnomalyBooster
from freshet.models.examples import Examples
from freshet.sources.workspace import materialize
from tests.rows import reading
from tests.support import settings, write_tables


@pytest.fixture
def three_weeks(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(AnomalyBooster.PARAMS, "maxIter", 1)
    common_fields = {
        "suhu_celcius": 25.0,
        "kelembapan_persen": 80.0,
        "kecepatan_angin_kmh": 5.0,
    }
    readings = [
        reading(
            f"2024-01-{day:02d} 03:00:00",
            curah_hujan_mm=day / 2,
            label_banjir=day % 2,
            **common_fields,
        )
        for day in range(1, 22)
    ]
    return write_tables(tmp_path, weather_readings=readings)


@pytest.fixture
def stored_plans(monkeypatch, capsys):
    plans = []

    def materialize_spy(df):
        if "tanggal" in df.columns:
            df.explain()
            plans.append(capsys.readouterr().out)
        return materialize(df)

    for module in queries, training:
        monkeypatch.setattr(module, "materialize", materialize_spy)
    return plans


def test_daily_training_data_is_hash_aggregated_and_materialized_once_before_split(
    spark, three_weeks, stored_plans
):
    assert queries.weather_anomaly_train(spark, three_weeks).count() == 21
    aggregation_plan, _ = stored_plans
    assert (
        "HashAggregate" in aggregation_plan
        and "ObjectHashAggregate" not in aggregation_plan
    )


def test_small_arrow_batches_are_combined_without_changing_scores(spark, monkeypatch):
    df = spark.range(0, 103, 1, 1).selectExpr(
        "id", "id % 17 rain", "id % 17 > 9 label_banjir"
    )
    model = AnomalyBooster.fit(Examples(df, ("rain",), ids=("id",)), maxIter=2)
    expected = model.score(df).collect()
    traversal_count = spark.sparkContext.accumulator(0)
    traverse_tree = descent.ways_down

    def traverse_tree_spy(*args):
        traversal_count.add(1)
        return traverse_tree(*args)

    monkeypatch.setattr(descent, "ways_down", traverse_tree_spy)
    monkeypatch.setattr(descent, "_ROWS_AT_ONCE", 40, raising=False)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert model.score(df).collect() == expected
    assert traversal_count.value == 3 * 2
