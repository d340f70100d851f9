"""Gradient boosting on binned examples, following Spark ML's ``GBTClassifier``.

Each level of a tree is one job: tasks build histograms of their blocks, and the driver selects the
splits from their sum. Only the smaller of two sibling nodes is aggregated; the other's histogram is
derived by subtraction from the parent's. Sampling is seeded by iteration and block, so a failed
task can safely be retried.

Transferring a block to a Python worker costs more than aggregating it, so blocks are cached packed,
with their margins and a bitmask of their sampled rows. Residuals are computed on the fly.
"""

import json
import math
import operator
from collections.abc import Callable, Iterator

import numpy as np
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import functions as F

from freshet.models.binned import BinnedExamples
from freshet.models.histograms import (
    RESIDUAL_UNIT,
    Block,
    Tree,
    find_best_splits,
    compress_sums,
    sample_features,
    inflated,
    retain_freed_memory,
    predict_leaf_means,
    make_leaf_nodes,
    pack_block,
    residual_histograms,
    freeze_imported_objects,
    split,
)
from freshet.operators.combine import constant_rows
from freshet.sources import files
from freshet.sources.workspace import temporary_folder

_ROUNDS_PER_CHECKPOINT = 15
_HISTOGRAMS_ADDED_AT_ONCE = 64
_LEVEL_PROPERTY = "freshet.boosting.level"


def fit_boosted_trees(
    examples: BinnedExamples, booster: GBTClassifier
) -> GBTClassificationModel:
    """Fit with the parameters of ``booster``. The first tree is fit to the labels, with weight 1."""
    seed = booster.getSeed() % 2**64
    subsampling_rate = booster.getSubsamplingRate()
    num_features = len(examples.edges)
    min_instances = booster.getMinInstancesPerNode()
    subset_size = examples.features_per_node(booster.getFeatureSubsetStrategy(), "all")
    tree_weights = [1.0] + [booster.getStepSize()] * (booster.getMaxIter() - 1)

    def grow_tree(rows: RDD, iteration: int) -> Tree:
        tree = make_leaf_nodes(np.zeros((1, 3)))
        nodes = np.array([0])
        histograms = _build_histogram_rdd(rows)
        sums = _count(rows, histograms, tree, nodes)
        for depth in range(1, booster.getMaxDepth() + 1):
            features = sample_features(
                [seed, 0, iteration, depth], len(nodes), num_features, subset_size
            )
            subset_sums = sums[np.arange(len(nodes))[:, None], features]
            weighted = (subset_sums * examples.weights).sum(axis=-1) * [
                1,
                RESIDUAL_UNIT,
            ]
            totals = np.concatenate(
                [subset_sums[..., :1, :].sum(axis=-1), weighted], axis=-1
            )
            tree.totals[nodes] = totals[:, 0].sum(axis=1)
            tree = split(tree, find_best_splits(nodes, features, totals, min_instances))
            is_split = tree.left[nodes] >= 0
            if depth == booster.getMaxDepth() or not is_split.any():
                break
            siblings = tree.left[nodes[is_split], None] + np.arange(2)
            is_smaller = tree.totals[siblings, 0].argmin(axis=1)[:, None] == np.arange(
                2
            )
            smaller_sums = _count(rows, histograms, tree, siblings[is_smaller])
            sums = np.repeat(sums[is_split] - smaller_sums, 2, axis=0)
            nodes = siblings.ravel()
            sums[is_smaller.ravel()] = smaller_sums
        return tree

    trees, previous_rows = [], None
    rows = examples.blocks().map(lambda block: (pack_block(Block(*block)), None, None))
    try:
        for iteration in range(len(tree_weights)):
            last_weighted_tree = (
                (trees[-1], tree_weights[iteration - 1]) if trees else (None, 0.0)
            )
            previous_rows, rows = rows, rows.map(
                _make_block_updater(
                    *last_weighted_tree, [seed, 1, iteration], subsampling_rate
                )
            )
            # The blocks are already bytes; a serialized cache would deserialize them for every job.
            rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)
            if iteration and iteration % _ROUNDS_PER_CHECKPOINT == 0:
                rows.checkpoint()
            trees.append(grow_tree(rows, iteration))
            previous_rows.unpersist()
    finally:
        rows.unpersist()
        rows.context.setLocalProperty(_LEVEL_PROPERTY, None)
    return _to_spark_model(examples, booster, trees, tree_weights)


def _make_block_updater(
    tree: Tree | None, tree_weight: float, seeds: list[int], subsampling_rate: float
) -> Callable:
    """Return a function that updates a packed block's margins with ``tree`` and resamples its rows."""

    def update_block(state: tuple) -> tuple:
        packed_block, margins, _ = state
        key, _, words, _ = packed_block
        if tree is not None:
            margins = (
                0.0 if margins is None else margins
            ) + tree_weight * predict_leaf_means(tree, packed_block)
        sample_mask = (
            np.random.default_rng([*seeds, *key]).random(len(words[0]), np.float32)
            < subsampling_rate
        )
        return packed_block, margins, np.packbits(sample_mask)

    return update_block


def _build_histogram_rdd(rows: RDD) -> RDD:
    """Build an RDD of per-partition histograms for the tree level set in the job's local property.

    Defining an RDD costs the driver more than running it, so one is reused for all levels of a tree.
    """

    def build_histograms(states: Iterator[tuple]) -> Iterator[tuple]:
        freeze_imported_objects()
        retain_freed_memory()
        level_json = TaskContext.get().getLocalProperty(_LEVEL_PROPERTY)
        *split_rules, nodes = map(np.array, json.loads(level_json))
        zero = np.zeros(1, np.int64)
        yield compress_sums(
            sum(
                (residual_histograms(*state, split_rules, nodes) for state in states),
                zero,
            )
        )

    return rows.mapPartitions(build_histograms)


def _count(rows: RDD, histograms: RDD, tree: Tree, nodes: np.ndarray) -> np.ndarray:
    """Sum the histograms from :func:`_build_histogram_rdd` for the given ``nodes`` of ``tree``."""
    level_json = json.dumps([array.tolist() for array in (*tree[:3], nodes)])
    rows.context.setLocalProperty(_LEVEL_PROPERTY, level_json)
    if (num_tasks := rows.getNumPartitions()) <= _HISTOGRAMS_ADDED_AT_ONCE:
        return sum(map(inflated, histograms.collect()))
    depth = math.ceil(math.log(num_tasks, _HISTOGRAMS_ADDED_AT_ONCE))
    return histograms.map(inflated).treeReduce(operator.add, depth)


def _to_spark_model(
    examples: BinnedExamples,
    booster: GBTClassifier,
    trees: list[Tree],
    tree_weights: list[float],
) -> GBTClassificationModel:
    """Save the trees in Spark ML's format and load them as a model. Unused variances are NaN."""
    spark = examples.stored.sparkSession
    nan_col = F.lit(math.nan)
    path = f"{temporary_folder(spark)}/booster"
    target = F.col("targets")[0]
    params = {param.name: value for param, value in booster.extractParamMap().items()}

    def build_metadata(class_name: str, params: dict, **extra_fields: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "sparkVersion": spark.version,
        }
        settings = {
            "uid": booster.uid,
            "timestamp": 0,
            "paramMap": params,
            "defaultParamMap": {},
        }
        return json.dumps(header | settings | extra_fields)

    examples.node_table(
        trees,
        prediction=F.zeroifnull(F.try_divide(target, "weight")),
        impurity=nan_col,
        impurityStats=F.array("weight", target, nan_col),
    ).write.parquet(f"{path}/data")
    constant_rows(spark, enumerate(tree_weights), "treeID int, weights double").select(
        "treeID",
        F.lit(build_metadata("regression.DecisionTreeRegressionModel", {})).alias(
            "metadata"
        ),
        "weights",
    ).write.parquet(f"{path}/treesMetadata")
    sizes = {"numFeatures": len(examples.edges), "numTrees": len(trees)}
    model_metadata = build_metadata(
        "classification.GBTClassificationModel", params, **sizes
    )
    files.write_text(spark, f"{path}/metadata/part-00000", model_metadata)
    return GBTClassificationModel.load(path)
