"""Random forest training on binned examples, following Spark ML's ``RandomForestClassifier``.

Each level of a batch of trees is one job: tasks build histograms of their blocks for every tree,
and the histograms are shuffled by tree to the tasks that select its splits. No per-row, per-tree
state is cached: bootstrap samples are seeded by tree and block, and rows are routed to their nodes
again at each level.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.models.binned import BinnedExamples
from freshet.models.histograms import (
    BINS,
    Block,
    Tree,
    build_cut_bitmaps,
    find_best_splits,
    count_classes,
    sample_features,
    retain_freed_memory,
    make_leaf_nodes,
    prune_tree,
    build_route,
    freeze_imported_objects,
    split,
)
from freshet.operators.combine import union_all
from freshet.sources.workspace import materialize

# Limits the number of nodes held in memory by the driver and by each task.
_TREES_AT_ONCE = 50
# Small enough for the gains of all candidate splits in a batch to fit in the CPU cache.
_NODES_PER_BATCH = 48
_POISSON_TABLE_SIZE = 2**16


def fit_random_forest(
    examples: BinnedExamples, forest: RandomForestClassifier
) -> DataFrame:
    """Fit with the parameters of ``forest`` and return the nodes in Spark ML's persistence format."""
    targets = F.col("targets")
    num_trees = forest.getNumTrees()
    node_tables = []
    sum_of_squares = F.aggregate(
        targets, F.lit(0.0), lambda acc, weight: acc + weight * weight
    )
    node_stats = {
        "prediction": F.array_position(targets, F.array_max(targets)) - 1.0,
        "impurity": 1 - F.try_divide(sum_of_squares, F.col("weight") ** 2),
        "impurityStats": targets,
    }
    blocks = examples.blocks().persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        for start in range(0, num_trees, _TREES_AT_ONCE):
            trees = _grow_trees(
                examples,
                blocks,
                forest,
                range(num_trees)[start : start + _TREES_AT_ONCE],
            )
            node_tables.append(
                materialize(examples.node_table(trees, start, **node_stats))
            )
    finally:
        blocks.unpersist()
    return union_all(node_tables)


def _grow_trees(
    examples: BinnedExamples,
    blocks: RDD,
    forest: RandomForestClassifier,
    tree_ids: range,
) -> list[Tree]:
    seed = forest.getSeed() % 2**64
    min_instances = forest.getMinInstancesPerNode()
    subset_size = examples.features_per_node(
        forest.getFeatureSubsetStrategy(), _auto_subset_strategy(forest)
    )
    trees = dict.fromkeys(
        tree_ids, make_leaf_nodes(np.zeros((1, 2 + len(examples.weights))))
    )
    frontier = dict.fromkeys(tree_ids, np.array([0]))
    num_features = len(examples.edges)

    def build_level_spec(tree_id: int, depth: int) -> tuple:
        features = sample_features(
            [seed, 0, tree_id, depth], len(frontier[tree_id]), num_features, subset_size
        )
        return trees[tree_id][:3], frontier[tree_id], features, depth

    for depth in range(forest.getMaxDepth()):
        level = {
            tree_id: build_level_spec(tree_id, depth)
            for tree_id in tree_ids
            if len(frontier[tree_id])
        }
        if not level:
            break
        for tree_id, totals, *splits in _split_level(
            blocks, level, examples.weights, forest
        ):
            first_child, trees[tree_id] = len(trees[tree_id].left), split(
                trees[tree_id], splits
            )
            trees[tree_id].totals[frontier[tree_id]] = totals
            child_totals = trees[tree_id].totals[first_child:]
            is_impure = np.count_nonzero(child_totals[:, 2:], axis=1) > 1
            frontier[tree_id] = first_child + np.flatnonzero(
                is_impure & (child_totals[:, 0] >= 2 * min_instances)
            )
    return [prune_tree(tree) for tree in trees.values()]


def _split_level(
    blocks: RDD,
    level: dict[int, tuple],
    weights: np.ndarray,
    forest: RandomForestClassifier,
) -> list[tuple]:
    """Return the id of each tree in ``level``, with its frontier nodes' totals and best splits."""
    seed = forest.getSeed() % 2**64
    min_instances = forest.getMinInstancesPerNode()
    broadcast_level = blocks.context.broadcast(level)
    poisson_table = _build_poisson_table(forest.getSubsamplingRate())

    def build_histograms(partition: Iterator[tuple]) -> Iterator[tuple]:
        freeze_imported_objects()
        retain_freed_memory()
        local_blocks = [Block(*block) for block in partition]
        cut_bitmaps = [build_cut_bitmaps(block.bins) for block in local_blocks]
        for tree_id, (
            split_rules,
            nodes,
            features,
            depth,
        ) in broadcast_level.value.items():
            route = build_route(*split_rules, nodes, depth)
            counts = np.zeros((*features.shape, len(weights), BINS), np.int32)
            for block, bitmaps in zip(local_blocks, cut_bitmaps):
                rng = np.random.PCG64([seed, 1, tree_id, *block.key])
                num_rows = len(block.labels)
                random_indices = rng.random_raw(math.ceil(num_rows / 4)).view(
                    np.uint16
                )[:num_rows]
                count_classes(
                    counts,
                    block,
                    bitmaps,
                    poisson_table.take(random_indices),
                    route,
                    features,
                )
            nonzero_mask = counts > 0
            nonzero_counts = counts.take(np.flatnonzero(nonzero_mask))
            min_dtype = np.min_scalar_type(nonzero_counts.max(initial=0))
            yield tree_id, (np.packbits(nonzero_mask), nonzero_counts.astype(min_dtype))

    def evaluate_splits(
        nodes: np.ndarray, features: np.ndarray, counts: np.ndarray
    ) -> tuple:
        class_counts = np.moveaxis(counts, 2, 0).astype(float, order="C")
        weighted = class_counts * weights[:, None, None, None]
        totals = np.moveaxis(
            np.array([sum(class_counts), sum(weighted), *weighted]), 0, -1
        )
        return totals[:, 0].sum(axis=1), *find_best_splits(
            nodes, features, totals, min_instances
        )

    def select_splits(tree_histograms: tuple[int, Iterable[tuple]]) -> tuple:
        tree_id, partial_histograms = tree_histograms
        _, nodes, features, _ = broadcast_level.value[tree_id]
        counts = np.zeros((*features.shape, len(weights), BINS), np.int64)
        for packed_mask, nonzero_counts in partial_histograms:
            counts.reshape(-1)[
                np.flatnonzero(np.unpackbits(packed_mask).view(bool))
            ] += nonzero_counts
        batch_ends = range(_NODES_PER_BATCH, len(nodes), _NODES_PER_BATCH)
        batch_results = map(
            evaluate_splits,
            *(np.split(array, batch_ends) for array in (nodes, features, counts)),
        )
        return tree_id, *map(np.concatenate, zip(*batch_results))

    try:
        num_tasks = min(len(level), blocks.getNumPartitions())
        return (
            blocks.mapPartitions(build_histograms)
            .groupByKey(num_tasks)
            .map(select_splits)
            .collect()
        )
    finally:
        broadcast_level.destroy()


def _auto_subset_strategy(forest: RandomForestClassifier) -> str:
    return "sqrt" if forest.getNumTrees() > 1 else "all"


def _build_poisson_table(mean: float) -> np.ndarray:
    """Build a lookup table that maps a uniform random index to a row's Poisson bootstrap count."""
    pmf = [math.exp(-mean) * mean**k / math.factorial(k) for k in range(16)]
    return np.searchsorted(
        np.cumsum(pmf), (np.arange(_POISSON_TABLE_SIZE) + 0.5) / _POISSON_TABLE_SIZE
    ).astype(np.uint8)
