"""Tests for gradient boosting on binned examples, using Spark ML as the reference."""

import gc
import pickle

import numpy as np
import pytest
from pyspark import RDD, SparkContext
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import functions as F

from freshet.models import binned, boosting, classifiers, histograms
from freshet.models.classifiers import AnomalyBooster
from freshet.models.examples import Examples
from freshet.models.leaves import read_leaves
from freshet.session import map_concurrently

NO_SAMPLING_PARAMS = {"subsamplingRate": 1.0, "featureSubsetStrategy": "all"}


def make_synthetic_examples(spark, num_rows):
    df = spark.range(num_rows).selectExpr(
        "id",
        "pmod(hash(id, 1), 30) AS rain",
        "pmod(hash(id, 2), 9) - 4.5D AS slope",
        "1.0D AS constant",
        "rain - slope + pmod(hash(id, 3), 60) > 55 AS label_banjir",
    )
    return Examples(df, ("rain", "slope", "constant"), ids=("id",))


def predict_scores(model, train):
    return model.score(train.rows).orderBy("id").toArrow()["score"].to_numpy()


def read_saved_nodes(spark, model, model_dir):
    model.save(spark, str(model_dir))
    return spark.read.parquet(f"{model_dir}/model/data").select("nodeData.*").toPandas()


def test_large_fit_counts_all_examples_without_spark_ml_fit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(GBTClassifier, "fit", None)
    model = AnomalyBooster.fit(
        make_synthetic_examples(spark, 200_000), maxIter=2, **NO_SAMPLING_PARAMS
    )
    nodes = read_saved_nodes(spark, model, tmp_path)
    assert nodes.rawCount[nodes.id == 0].tolist() == [200_000, 200_000]
    assert nodes.rawCount[nodes.leftChild < 0].sum() == 400_000


def test_model_matches_spark_ml_without_sampling(spark, tmp_path, monkeypatch):
    # Use enough rows to avoid ties in split gain, which rounding error would break.
    train = make_synthetic_examples(spark, 9000)
    params = {"maxIter": 5, **NO_SAMPLING_PARAMS}
    expected = AnomalyBooster.fit(train, **params)
    monkeypatch.setattr(classifiers, "_FEWEST_BINNED_ROWS", 1)
    monkeypatch.setattr(binned, "_BLOCK_ROWS", 400)
    monkeypatch.setattr(boosting, "_ROUNDS_PER_CHECKPOINT", 2)
    AnomalyBooster.fit(train, **params).save(spark, f"{tmp_path}/binned")
    actual = AnomalyBooster.load(spark, f"{tmp_path}/binned")
    assert predict_scores(actual, train) == pytest.approx(
        predict_scores(expected, train), abs=1e-6
    )
    importances = [
        list(model.model.featureImportances.toArray()) for model in (actual, expected)
    ]
    assert importances[0] == pytest.approx(importances[1], abs=1e-6)

    expected.save(spark, f"{tmp_path}/plain")
    actual_leaves, expected_leaves = (
        read_leaves(spark, f"{tmp_path}/{name}/model", actual.model.treeWeights, 3)
        for name in ("binned", "plain")
    )
    assert actual_leaves.share == pytest.approx(expected_leaves.share)


def test_sampling_depends_on_seed_not_parallelism_or_partitioning(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(classifiers, "_FEWEST_BINNED_ROWS", 1)
    monkeypatch.setattr(AnomalyBooster, "most_rows_per_task", 100)
    monkeypatch.setattr(boosting, "_HISTOGRAMS_ADDED_AT_ONCE", 3)
    train = make_synthetic_examples(spark, 3000)
    models = []
    for cores, seed in (1, 42), (4, 42), (1, 43):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        repartitioned = train.with_rows(train.rows.repartition(cores + 1))
        models.append(
            AnomalyBooster.fit(repartitioned, partitions=4, maxIter=2, seed=seed)
        )
    baseline, same_seed, other_seed = (predict_scores(model, train) for model in models)
    assert np.array_equal(baseline, same_seed) and not np.array_equal(
        baseline, other_seed
    )
    nodes = read_saved_nodes(spark, models[0], tmp_path)
    sample_sizes = nodes.rawCount[nodes.id == 0]
    assert sample_sizes.is_unique and sample_sizes.tolist() == pytest.approx(
        [2400, 2400], abs=90
    )
    assert nodes.rawCount.min() >= 5


def test_single_class_produces_trees_without_splits(spark, monkeypatch):
    train = make_synthetic_examples(spark, 12).where(~F.col("label_banjir"))
    expected = predict_scores(AnomalyBooster.fit(train, maxIter=2), train)
    monkeypatch.setattr(classifiers, "_FEWEST_BINNED_ROWS", 1)
    monkeypatch.setattr(AnomalyBooster, "most_rows_per_task", 1)
    model = AnomalyBooster.fit(train, partitions=8, maxIter=2)
    assert model.model.totalNumNodes == 2
    assert predict_scores(model, train) == pytest.approx(expected)


def test_tree_level_avoids_cache_deserialization_and_gc_scan_of_imports(
    spark, monkeypatch
):
    original_count = boosting._count
    original_histograms = histograms.residual_histograms
    storage_levels = []
    gc_limit_exceeded = spark.sparkContext.accumulator(0)

    def count_spy(rdd, *args):
        storage_levels.append(rdd.getStorageLevel())
        return original_count(rdd, *args)

    def histograms_spy(*args):
        gc_limit_exceeded.add(len(gc.get_objects()) > 25_000)
        return original_histograms(*args)

    monkeypatch.setattr(classifiers, "_FEWEST_BINNED_ROWS", 1)
    monkeypatch.setattr(boosting, "_count", count_spy)
    monkeypatch.setattr(boosting, "residual_histograms", histograms_spy)
    AnomalyBooster.fit(make_synthetic_examples(spark, 300), maxIter=1)
    assert storage_levels and all(
        level.deserialized and level.useDisk for level in storage_levels
    )
    assert gc_limit_exceeded.value == 0


def test_tree_levels_reuse_one_rdd_and_concurrent_fits_are_isolated(spark, monkeypatch):
    train = make_synthetic_examples(spark, 3000)
    original_collect = RDD.collect
    rdd_ids = []

    def collect_spy(rdd):
        rdd_ids.append(rdd.id())
        return original_collect(rdd)

    def fit(seed):
        return AnomalyBooster.fit(train, maxIter=2, seed=seed)

    monkeypatch.setattr(classifiers, "_FEWEST_BINNED_ROWS", 1)
    monkeypatch.setattr(RDD, "collect", collect_spy)
    baseline_model = fit(1)
    assert (len(rdd_ids), len(set(rdd_ids))) == (12, 2)
    concurrent_model, *_ = map_concurrently(spark, fit, [1, 2, 3])
    assert np.array_equal(
        predict_scores(concurrent_model, train), predict_scores(baseline_model, train)
    )


@pytest.mark.parametrize(
    "features, row_bytes", [(1, 5), (2, 6), (4, 7), (11, 12), (12, 12)]
)
def test_boosting_round_caches_bins_and_labels_compactly(features, row_bytes):
    rng, num_rows = np.random.default_rng(0), 10_001
    bins = rng.integers(32, size=(features, num_rows), dtype="u1")
    block = histograms.Block((3, 4), bins, rng.integers(2, size=num_rows, dtype="u1"))
    update_block = boosting._make_block_updater(
        histograms.make_leaf_nodes(np.ones((1, 3))), 0.5, [0], 0.8
    )
    packed_block, margins, _ = state = update_block(
        (histograms.pack_block(block), None, None)
    )
    assert all(map(np.array_equal, histograms.unpacked(*packed_block), block))
    assert margins.tolist() == [0.5] * num_rows
    assert len(pickle.dumps(state)) < (row_bytes + 0.5) * num_rows


@pytest.mark.parametrize("features, depth", [(12, 0), (5, 2), (4, 5), (11, 9)])
def test_residual_histograms_are_exact_and_unpack_only_counted_rows(
    monkeypatch, features, depth
):
    rng = np.random.default_rng(depth)
    num_rows = 30_001
    unpacked_sizes = []
    original_unpack = histograms.unpacked
    bins = rng.integers(32, size=(features, num_rows), dtype="u1")
    labels, sample_mask = rng.integers(2, size=(2, num_rows), dtype="u1")
    tree = histograms.make_leaf_nodes(np.zeros((1, 3)))
    row_nodes = np.zeros(num_rows, int)
    for _ in range(depth):
        parents = np.flatnonzero(tree.left < 0)
        splits = rng.integers(features, size=len(parents)), rng.integers(
            31, size=len(parents)
        )
        tree = histograms.split(
            tree, (parents, *splits, 0, np.zeros((len(parents), 2, 3)))
        )
        goes_right = (
            bins[tree.feature[row_nodes], np.arange(num_rows)] > tree.cut[row_nodes]
        )
        row_nodes = tree.left[row_nodes] + goes_right
    target_nodes = np.flatnonzero(tree.left < 0)[::2]
    expected = np.zeros((2**10, features, 32, 2, 2), int)
    for feature, values in enumerate(bins):
        np.add.at(expected, (row_nodes, feature, values, 0, labels), sample_mask)
    expected[..., 1, :] = expected[..., 0, :] * [-1, 1] / histograms.RESIDUAL_UNIT

    def unpack_spy(*args):
        unpacked_sizes.append(len((block := original_unpack(*args)).labels))
        return block

    monkeypatch.setattr(histograms, "unpacked", unpack_spy)
    packed_block = histograms.pack_block(histograms.Block((0, 0), bins, labels))
    actual = histograms.residual_histograms(
        packed_block, None, np.packbits(sample_mask), tree[:3], target_nodes
    )
    assert np.array_equal(actual, expected[target_nodes])
    assert np.array_equal(
        histograms.inflated(compressed := histograms.compress_sums(actual)), actual
    )
    assert len(pickle.dumps(compressed)) < actual.nbytes / 3
    assert unpacked_sizes == [sample_mask[np.isin(row_nodes, target_nodes)].sum()]


@pytest.mark.parametrize("fewest_binned, depth", [(1, 6), (10**6, 9)])
def test_scores_match_spark_ml_without_calling_transform(
    spark, monkeypatch, fewest_binned, depth
):
    monkeypatch.setattr(classifiers, "_FEWEST_BINNED_ROWS", fewest_binned)
    train = make_synthetic_examples(spark, 2001)
    model = AnomalyBooster.fit(train, maxIter=3, maxDepth=depth)
    rain = F.when(F.col("id") > 0, F.col("id") % 60 / 2).otherwise(np.nan)
    boundary_examples = train.with_rows(train.rows.withColumn("rain", rain))
    vectors_df = boundary_examples.rows.withColumn(
        "features", model.vector(model.features)
    )
    expected = [
        row.probability[1]
        for row in sorted(model.model.transform(vectors_df).collect())
    ]
    monkeypatch.setattr(GBTClassificationModel, "transform", None)
    assert predict_scores(model, boundary_examples) == pytest.approx(
        expected, abs=1e-14
    )
