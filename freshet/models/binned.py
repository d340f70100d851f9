"""Training examples stored as blocks of bin indices, for histogram-based tree training.

Spark ML keeps several objects per example and iterates over them at every level of every tree.
Here an example takes one byte per feature, and a task aggregates a whole block at a time.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from freshet.models import descent, histograms
from freshet.models.examples import Examples
from freshet.models.histograms import BINS, Block, Tree
from freshet.sources.workspace import checkpoint_to_shared_folder

# Ship these modules with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(descent)
cloudpickle.register_pickle_by_value(histograms)

# The Spark ML parameters supported when training on binned examples.
BINNED_PARAMS = frozenset(
    "numTrees maxIter maxDepth stepSize subsamplingRate featureSubsetStrategy "
    "minInstancesPerNode seed".split()
)
# Sample size for computing bin edges, as in Spark ML. The histograms still use all examples.
_EDGE_SAMPLE_ROWS = 10_000
# Small enough for a block's intermediate values to fit in the CPU cache.
_BLOCK_ROWS = 65_536
_BLOCK_SCHEMA = "part long, number long, cells binary"


@dataclass(frozen=True)
class BinnedExamples:
    """The ``stored`` blocks, each feature's bin ``edges``, and the class ``weights``."""

    stored: DataFrame
    edges: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls,
        train: Examples,
        label: Column,
        weights: Sequence[float],
        partitions: int,
        num_tasks: int,
    ) -> Self:
        """Bin all of ``train`` into blocks and distribute them across ``num_tasks`` tasks.

        The example ids and ``partitions`` determine which rows each block contains.
        """
        columns = [
            *(F.col(name).cast("double") for name in train.features),
            label.alias("_label"),
        ]
        *values, labels = map(
            np.array, train.sample(_EDGE_SAMPLE_ROWS).rows.select(columns).toArrow()
        )
        edges = np.array(
            [
                _compute_bin_edges(feature, np.take(weights, labels))
                for feature in values
            ]
        )
        block_rows = _BLOCK_ROWS

        def to_bins(batch: pa.RecordBatch) -> np.ndarray:
            *values, labels = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            if not np.isfinite(values).all():
                raise ValueError("features must not be null, NaN or infinite")
            return np.array([*map(np.searchsorted, edges, values), labels], np.uint8)

        def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if binned_batches := list(map(to_bins, batches)):
                bin_matrix = np.hstack(binned_batches)
                partition_id = TaskContext.get().partitionId()
                blocks = np.array_split(
                    bin_matrix, math.ceil(bin_matrix.shape[1] / block_rows), axis=1
                )
                for block_index, block in enumerate(blocks):
                    row = {
                        "part": partition_id,
                        "number": block_index,
                        "cells": block.tobytes(),
                    }
                    yield pa.RecordBatch.from_pylist([row])

        partitioned_df = train.rows.repartition(
            partitions, *train.ids
        ).sortWithinPartitions(*train.ids)
        blocks = partitioned_df.select(columns).mapInArrow(to_blocks, _BLOCK_SCHEMA)
        round_robin_id = F.col("number") * partitions + F.col("part")
        balanced_blocks = blocks.repartitionById(num_tasks, round_robin_id.cast("int"))
        return cls(
            checkpoint_to_shared_folder(balanced_blocks), edges, np.array(weights)
        )

    def blocks(self) -> RDD:
        """Return the blocks as an RDD of arrays, to avoid query planning on every training pass."""
        num_columns = len(self.edges) + 1

        def decode(row: Row) -> tuple:
            cells = np.frombuffer(row.cells, np.uint8).reshape(num_columns, -1)
            return (row.part, row.number), cells[:-1], cells[-1]

        return self.stored.rdd.map(decode)

    def features_per_node(self, strategy: str, auto_strategy: str) -> int:
        """Return the number of features per node for a Spark ML ``featureSubsetStrategy``."""
        total = len(self.edges)
        strategy = strategy.lower().replace("auto", auto_strategy)
        subset_sizes = {
            "all": total,
            "sqrt": total**0.5,
            "log2": math.log2(total),
            "onethird": total / 3,
        }
        if strategy in subset_sizes:
            return max(1, math.ceil(subset_sizes[strategy]))
        requested = (
            int(strategy) if strategy.isdigit() else math.ceil(float(strategy) * total)
        )
        return min(total, requested)

    def node_table(
        self, trees: Sequence[Tree], first_tree_id: int = 0, **node_stats: Column
    ) -> DataFrame:
        """Convert ``trees`` to a DataFrame of nodes in Spark ML's persistence format.

        ``node_stats`` must define ``prediction``, ``impurity`` and ``impurityStats`` in terms of a
        node's ``weight`` and its array of weighted ``targets``.
        """
        sizes = [len(tree.left) for tree in trees]
        nodes = Tree(*map(np.concatenate, zip(*trees)))
        row_counts, weight, *targets = nodes.totals.T
        targets = {f"target_{index}": values for index, values in enumerate(targets)}
        columns = {
            "tree": np.repeat(
                first_tree_id + np.arange(len(trees), dtype=np.int32), sizes
            ),
            "id": np.concatenate([np.arange(size, dtype=np.int32) for size in sizes]),
            "threshold": self.edges[nodes.feature, nodes.cut],
            **{name: getattr(nodes, name) for name in ("feature", "left", "gain")},
        }
        table = pa.table(columns | targets | {"rows": row_counts, "weight": weight})
        # Without a shuffle, Spark would assemble the nodes one by one on the driver.
        flat_df = self.stored.sparkSession.createDataFrame(table).repartition("tree")

        def build_split_field(
            name: str, value: Column, leaf_default: object = -1
        ) -> Column:
            return F.when(F.col("left") >= 0, value).otherwise(leaf_default).alias(name)

        node = F.struct(
            "id",
            *(
                node_stats[name].alias(name)
                for name in ("prediction", "impurity", "impurityStats")
            ),
            F.col("rows").cast("long").alias("rawCount"),
            build_split_field("gain", F.col("gain")),
            build_split_field("leftChild", F.col("left")),
            build_split_field("rightChild", F.col("left") + 1),
            F.struct(
                build_split_field("featureIndex", F.col("feature")),
                build_split_field(
                    "leftCategoriesOrThreshold", F.array("threshold"), F.array()
                ),
                F.lit(-1).alias("numCategories"),
            ).alias("split"),
        )
        with_targets = flat_df.withColumn("targets", F.array(*targets))
        return with_targets.select(
            F.col("tree").alias("treeID"), node.alias("nodeData")
        )


def _compute_bin_edges(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute weighted quantile bin edges as midpoints between values, padded with infinity."""
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) >= BINS:
        cum_weights = np.bincount(inverse, weights).cumsum()
        edge_indices = np.arange(BINS - 1)
        quantile_indices = np.searchsorted(
            cum_weights, (edge_indices + 1) * cum_weights[-1] / BINS
        )
        # If one value would span several bins, shift the duplicate edges to neighbouring values.
        shifts = np.maximum.accumulate(quantile_indices - edge_indices).clip(
            max=len(midpoints) - len(edge_indices)
        )
        midpoints = midpoints[edge_indices + shifts]
    return np.pad(midpoints, (0, BINS - 1 - len(midpoints)), constant_values=np.inf)
