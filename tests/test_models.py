"""Test training, persistence, scoring and explanations with held-out data and brute-force checks.

The ensembles are kept small here, since their size only affects training time.
"""

import math
from concurrent.futures import ThreadPoolExecutor, wait
from itertools import combinations

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from freshet.cleaning.datasets import read_environment
from freshet.cleaning.features import build_features
from freshet.cleaning.weather import DAY_KEY
from freshet.models import examples, explain, queries, training
from freshet.models.capacity import room_for
from freshet.models.classifiers import FOREST_NODES_SETTING, AnomalyBooster, RiskForest
from freshet.models.store import ModelStore
from freshet.models.training import side
from freshet.operators.sampling import sample_fixed_size
from freshet.sources.workspace import materialize
from tests.rows import record
from tests.support import (
    assert_same_rows,
    pairwise_auc,
    settings,
    collect_tuples,
    write_tables,
)

ROUNDS = 6


@pytest.fixture(scope="module")
def features(spark, medium_dir):
    return materialize(build_features(read_environment(spark, medium_dir)))


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return ModelStore(spark, str(tmp_path_factory.mktemp("models")))


@pytest.fixture(scope="module")
def forest(features, store):
    return training.train_risk_model(
        examples.risk_examples(features), store, numTrees=30
    )


@pytest.fixture(scope="module")
def booster(features, store):
    examples_with_constant = examples.anomaly_examples(
        features.withColumn("hujan_lag3", F.lit(1.0))
    )
    return training.train_anomaly_model(examples_with_constant, store, maxIter=ROUNDS)


def test_rainfall_has_highest_feature_importance_in_forest(spark, forest):
    ranking = (
        explain.split_importance(spark, forest.model).toPandas().sort_values("rank_no")
    )
    assert ranking.feature.iloc[0] == "avg_rainfall"
    assert ranking.importance.sum() == pytest.approx(1)
    assert ranking.charted.tolist() == [True] * 15 + [False] * 6


def test_partition_count_depends_on_rows_not_cores_and_is_saved(
    forest, store, monkeypatch
):
    train = forest.examples.with_rows(forest.examples.rows.union(forest.examples.rows))
    results = []
    for cores in (2, 400):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        model = RiskForest.fit(train, numTrees=2, maxDepth=3)
        results.append((model.partitions, model.model.featureImportances))
    assert results[0] == results[1] and results[0][0] > 2
    assert store.load(RiskForest).partitions == forest.model.partitions


def test_fit_is_independent_of_input_partitioning(booster):
    train = side(booster.examples, "train")
    refitted = AnomalyBooster.fit(
        train.with_rows(train.rows.repartition(5)), maxIter=ROUNDS
    )
    assert_same_rows(
        refitted.score(train.rows), collect_tuples(booster.model.score(train.rows))
    )


def test_permutation_reduces_auc_except_for_constant_feature(booster, tiny_blocks):
    importances = explain.permutation_importance(
        booster.model, side(booster.examples, "test")
    ).collect()
    auc_drop_by_feature = {row.feature: row.auc_drop for row in importances}
    assert [row.base_auc for row in importances] == pytest.approx(
        [booster.metrics["auc_roc"]] * 12
    )
    assert auc_drop_by_feature["hujan_lag3"] == 0
    assert importances[0].auc_drop == max(auc_drop_by_feature.values()) > 0.03


def test_shapley_contributions_and_base_value_sum_to_log_odds(booster, store):
    test = side(booster.examples, "test")
    sample = test.with_rows(sample_fixed_size(test.rows, test.ids, 20))
    leaves = explain.load_leaves(store, booster.model)
    contributions = explain.shapley_contributions(
        booster.model, leaves, sample
    ).toPandas()
    assert len(contributions) == 20 * 12
    for _, group in contributions.groupby("record_no"):
        score = group.skor_anomali.iloc[0]
        base_value = group.base_value.iloc[0]
        assert base_value + group.contribution.sum() == pytest.approx(
            math.log(score / (1 - score))
        )
    assert contributions.sort_values(
        "rank_no"
    ).mean_abs_contribution.is_monotonic_decreasing


def test_shapley_values_match_brute_force_sum_over_coalitions(booster, store):
    leaves = explain.load_leaves(store, booster.model)
    values = np.array(
        booster.examples.rows.select(*booster.model.features).first(), float
    )
    in_bounds = (leaves.lower < values) & (values <= leaves.upper)
    feature_indices = range(len(values))
    coalition_values = {
        frozenset(coalition): leaves.log_odds
        @ np.where(np.isin(feature_indices, coalition), in_bounds, leaves.share).prod(
            axis=1
        )
        for size in range(len(values) + 1)
        for coalition in combinations(feature_indices, size)
    }
    expected = [
        sum(
            (coalition_values[coalition | {feature}] - value)
            / math.comb(len(values) - 1, len(coalition))
            for coalition, value in coalition_values.items()
            if feature not in coalition
        )
        / len(values)
        for feature in feature_indices
    ]
    _, actual = leaves.shapley_values(np.stack([values * 0, values]))
    assert actual == pytest.approx(expected, abs=1e-9)


def test_learning_curve_reports_auc_per_boosting_round(booster, store):
    leaves = explain.load_leaves(store, booster.model)
    curve = sorted(
        explain.learning_curve(booster.model, leaves, booster.examples).collect()
    )
    test_rows = collect_tuples(
        side(booster.examples, "test").rows.select(
            "label_banjir", *booster.model.features
        )
    )
    first_tree = booster.model.model.trees[0]
    first_auc = pairwise_auc(
        (label, first_tree.predict(Vectors.dense(row))) for label, *row in test_rows
    )
    assert [(row.round_no, row.test_rows) for row in curve] == [
        (n + 1, len(test_rows)) for n in range(ROUNDS)
    ]
    assert curve[0].test_auc == pytest.approx(first_auc, abs=0.0012)
    assert curve[-1].test_auc == pytest.approx(booster.metrics["auc_roc"], abs=0.0012)
    assert curve[-1].train_auc > curve[0].train_auc


def test_learning_curve_counts_every_batch_without_spark_ml_transform(
    spark, booster, store, monkeypatch
):
    monkeypatch.setattr(type(booster.model.model), "transform", None)
    leaves = explain.load_leaves(store, booster.model)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "30"}):
        curve = sorted(
            explain.learning_curve(booster.model, leaves, booster.examples).collect()
        )
    test = side(booster.examples, "test").rows.toPandas()
    values = test[list(booster.model.features)].to_numpy(float)[:, None]
    leaf_scores = ((leaves.lower < values) & (values <= leaves.upper)).all(
        axis=2
    ) * leaves.log_odds
    staged_scores = np.cumsum(
        [leaf_scores[:, leaves.tree == tree].sum(axis=1) for tree in range(ROUNDS)], 0
    )
    aucs = [
        pairwise_auc(zip(test.label_banjir, scores.tolist()))
        for scores in staged_scores
    ]
    assert [row.test_auc for row in curve] == pytest.approx(aucs, abs=0.001)
    assert {row.train_rows + row.test_rows for row in curve} == {
        booster.examples.rows.count()
    }


def test_cross_validation_scores_match_out_of_fold_predictions(features):
    all_examples = examples.anomaly_examples(features)
    cv_result = training.cross_validate_anomaly_model(all_examples, maxIter=2)
    predictions = cv_result.predictions.toPandas()
    assert (
        predictions.record_no.nunique() == len(predictions) == all_examples.rows.count()
    )
    folds = [fold for _, fold in predictions.groupby("fold")]
    aucs = [pairwise_auc(zip(fold.label_banjir, fold.score)) for fold in folds]
    assert [fold.fold_score.iloc[0] for fold in folds] == pytest.approx(aucs)
    assert (len(aucs), cv_result.mean, cv_result.std) == pytest.approx(
        (5, np.mean(aucs), np.std(aucs))
    )


def test_concurrent_fits_block_only_when_exceeding_cluster_capacity(spark):
    def fit(num_rows):
        with room_for(spark, num_rows):
            return num_rows

    with ThreadPoolExecutor() as pool:
        with room_for(spark, 10**5):
            small_fit = pool.submit(fit, 10**5)
            large_fit = pool.submit(fit, 10**12)
            assert (
                small_fit.result(timeout=30) and not wait([large_fit], timeout=0.5).done
            )
        assert large_fit.result(timeout=30)


def test_hold_out_split_does_not_recompute_examples(spark, tiny_blocks):
    udf_calls = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def compute_label(row_id):
        udf_calls.add(1)
        return row_id % 3 == 0

    df = spark.range(200).select(F.col("id"), compute_label("id").alias("label_banjir"))
    assert training.hold_out(examples.Examples(df, (), ids=("id",))).rows.count() == 200
    assert udf_calls.value == 200


def test_scoring_raises_when_forest_exceeds_node_limit(spark, forest):
    with settings(spark, {FOREST_NODES_SETTING: "100"}), pytest.raises(
        ValueError, match="nodes"
    ):
        forest.model.score(forest.examples.rows)


def test_cross_validation_scores_at_chance_on_random_labels(features):
    random_label = F.when(F.hash("record_no") > 0, "rendah").otherwise("kritis")
    random_examples = examples.risk_examples(
        features.limit(1500).withColumn("status_risiko", random_label)
    )
    cv_result = training.cross_validate_risk_model(
        random_examples, folds=2, numTrees=10
    )
    assert cv_result.mean == pytest.approx(0.5, abs=0.06)


def test_short_series_raises_no_examples_error(spark, tmp_path):
    data_dir = write_tables(tmp_path, environment_monthly=[record(i) for i in range(7)])
    with pytest.raises(examples.NoExamples, match="no sequence can be made"):
        queries.sequence_model_train(spark, data_dir)


@pytest.mark.parametrize(
    "monthly, daily, width", [(51, 50, 12), (51, 51, 4), (50, 0, 4)]
)
def test_anomaly_model_prefers_monthly_features_given_enough_rows(
    spark, monthly, daily, width
):
    def create_source_df(num_rows, columns):
        return spark.range(num_rows).withColumns(
            {name: F.lit(1.0) for name in columns} | {"label_banjir": F.lit(True)}
        )

    selected_examples, _ = examples.choose_anomaly_source(
        create_source_df(monthly, ["record_no", *examples.ANOMALY_FEATURES]),
        create_source_df(daily, [*DAY_KEY, *examples.WEATHER_FEATURES]),
    )
    assert len(selected_examples.features) == width


def test_source_missing_label_or_features_raises(features):
    with pytest.raises(ValueError, match="lacks the label"):
        examples.anomaly_examples(features.drop("label_banjir"))
    with pytest.raises(ValueError, match="none of the features"):
        examples.weather_examples(features)
