"""Tests for the random forest on binned examples and its fallback to Spark ML."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from freshet.domain import RISK_LEVELS
from freshet.models import bagging, binned, classifiers, histograms
from freshet.models.classifiers import RiskForest
from freshet.models.examples import Examples


def make_synthetic_examples(spark, num_rows):
    df = spark.range(num_rows).selectExpr(
        "id", "pmod(hash(id, 1), 30) AS rain", "pmod(hash(id, 2), 9) AS slope"
    )
    level = F.lit(list(RISK_LEVELS))[
        F.expr("int((rain + slope + pmod(hash(id, 3), 11)) / 12)")
    ]
    return Examples(df.withColumn("level", level), ("rain", "slope"), "level", ("id",))


def test_large_fit_bootstraps_each_tree_from_all_examples(spark, monkeypatch):
    monkeypatch.setattr(RandomForestClassifier, "fit", None)
    monkeypatch.setattr(bagging, "_TREES_AT_ONCE", 2)
    model = RiskForest.fit(
        make_synthetic_examples(spark, 200_000), numTrees=3, maxDepth=2
    )
    nodes_df = model.model.nodes.select("treeID", "nodeData.*")
    root_counts = dict(nodes_df.where("id = 0").select("treeID", "rawCount").collect())
    assert root_counts == pytest.approx(dict.fromkeys(range(3), 200_000), rel=0.01)
    assert len(set(root_counts.values())) == 3


def test_unsupported_params_fall_back_to_spark_ml(spark, monkeypatch):
    monkeypatch.setattr(classifiers, "_FEWEST_BINNED_ROWS", 1)
    model = RiskForest.fit(
        make_synthetic_examples(spark, 300), numTrees=2, minInfoGain=0.9
    )
    assert model.model.totalNumNodes == 2


@pytest.mark.parametrize("depth", [0, 3, 7, 10])
def test_node_counts_are_exact_with_bitmap_routing_of_top_levels(depth):
    rng = np.random.default_rng(depth)
    tree = histograms.make_leaf_nodes(np.zeros((1, 3)))
    nodes = [0]
    bins, (labels, weights) = rng.integers(32, size=(5, 3001), dtype="u1"), rng.choice(
        4, (2, 3001)
    )
    row_nodes = np.zeros(3001, int)
    for _ in range(depth):
        parents = np.delete(nodes, slice(4, None, 5))
        num_nodes = len(tree.left)
        splits = rng.integers(5, size=len(parents)), rng.integers(31, size=len(parents))
        tree = histograms.split(
            tree, (parents, *splits, 0, np.zeros((len(parents), 2, 3)))
        )
        nodes = np.arange(num_nodes, len(tree.left))
        left = tree.left[row_nodes]
        goes_right = (
            bins[tree.feature[row_nodes], np.arange(3001)] > tree.cut[row_nodes]
        )
        row_nodes = np.where(left < 0, row_nodes, left + goes_right)
    target_nodes = np.delete(nodes, slice(2, None, 3))
    features = histograms.sample_features([0], len(target_nodes), 5, 2)
    counts, expected = np.zeros((2, len(target_nodes), 2, 4, 32), np.int32)
    for (node_idx, subset_idx), feature in np.ndenumerate(features):
        mask = row_nodes == target_nodes[node_idx]
        np.add.at(
            expected[node_idx, subset_idx],
            (labels[mask], bins[feature, mask]),
            weights[mask],
        )

    block = histograms.Block((0, 0), bins, labels)
    route = histograms.build_route(*tree[:3], target_nodes, depth)
    histograms.count_classes(
        counts, block, histograms.build_cut_bitmaps(bins), weights, route, features
    )
    assert np.array_equal(counts, expected) and counts.any()
    assert route.steps == max(0, depth - 7)
