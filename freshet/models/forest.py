"""Node-table representation of a fitted random forest, with vectorised scoring.

Spark ML's model uses several objects per node, which the driver serialises for every stage and
every task deserialises. Stored as arrays, a node takes about 40 bytes and is broadcast to each
executor once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.columns import alias_columns
from freshet.models import descent
from freshet.models.descent import TreeTraverser, by_feature

# Pickle the descent module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(descent)

_NODES_PER_READ = 500_000


def read_tree_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read ``treeID`` and ``nodeData`` from a forest saved by Spark ML or :meth:`Forest.save`."""
    return spark.read.parquet(f"{path}/data")


def flatten_nodes(nodes: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Flatten :func:`read_tree_nodes` output to ID, child and split columns plus ``extra_cols``."""
    return nodes.select("treeID", "nodeData.*").select(
        "treeID",
        "id",
        "leftChild",
        "rightChild",
        F.col("split.featureIndex").alias("feature"),
        F.get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
        *extra_cols,
    )


def tree_arrays(tree: pd.DataFrame) -> tuple:
    """Convert one tree's :func:`flatten_nodes` rows to arrays for traversal.

    Returns each node's split feature, threshold, right and left child, and leaf index. Leaves
    point to themselves, so records that reach a leaf early stay there for the remaining steps.
    """
    is_split = tree.leftChild.to_numpy() >= 0
    children = np.where(
        is_split[:, None], tree[["rightChild", "leftChild"]], tree[["id"]]
    )
    return (
        np.where(is_split, tree.feature, 0),
        tree.threshold.to_numpy(copy=True),
        children.ravel(),
        np.cumsum(~is_split, dtype=np.int32) - 1,
    )


@dataclass(frozen=True)
class Forest:
    """A random forest held as a ``nodes`` DataFrame and broadcast ``trees`` arrays.

    ``totalNumNodes`` and ``featureImportances`` follow Spark ML's naming.
    """

    nodes: DataFrame
    trees: Broadcast
    totalNumNodes: int
    featureImportances: DenseVector

    @classmethod
    def of(cls, nodes: DataFrame, feature_count: int, class_count: int) -> Self:
        """Build a forest from :func:`read_tree_nodes` output. Importances weight trees equally."""
        weight_cols = {
            f"class_{i}": F.col("impurityStats")[i] for i in range(class_count)
        }
        flat_df = flatten_nodes(nodes, "gain", *alias_columns(weight_cols))
        node_count, trees, gains = nodes.count(), {}, {}
        batch_count = math.ceil(node_count / _NODES_PER_READ)
        for batch_id in range(batch_count):
            batch = (
                flat_df.where(F.col("treeID") % batch_count == batch_id)
                .toArrow()
                .to_pandas()
            )
            for tree_id, tree in batch.sort_values("id").groupby("treeID"):
                is_split = tree.leftChild.to_numpy() >= 0
                weights = tree[list(weight_cols)].to_numpy()
                trees[tree_id] = (*tree_arrays(tree), _normalize(weights[~is_split]))
                split_gains = (tree.gain * weights.sum(axis=1))[is_split]
                gains[tree_id] = _normalize(
                    np.bincount(tree.feature[is_split], split_gains, feature_count)
                )
        importances = DenseVector(
            _normalize(sum(gains[tree_id] for tree_id in sorted(gains)))
        )
        broadcast_trees = nodes.sparkSession.sparkContext.broadcast(
            [trees[i] for i in sorted(trees)]
        )
        return cls(nodes, broadcast_trees, node_count, importances)

    def save(self, path: str) -> None:
        """Write the nodes as Parquet to a new directory."""
        self.nodes.write.parquet(f"{path}/data")

    def probabilities(self, features: Column) -> Column:
        """Predict class probabilities for a ``features`` array by averaging leaf distributions."""
        trees = self.trees

        @F.arrow_udf("array<double>")
        def class_probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            traverser = TreeTraverser(trees.value)
            for batch in batches:
                votes = 0
                leaf_nodes = traverser.leaves(by_feature(batch))
                for (*_, leaf_indices, leaf_probs), node_ids in zip(
                    trees.value, leaf_nodes
                ):
                    votes += leaf_probs.take(leaf_indices.take(node_ids), axis=0)
                offsets = np.arange(0, votes.size + 1, votes.shape[1], np.int32)
                probs = votes / votes.sum(axis=1, keepdims=True)
                yield pa.ListArray.from_arrays(offsets, probs.ravel())

        return class_probabilities(features)


def _normalize(values: np.ndarray) -> np.ndarray:
    totals = values.sum(axis=-1, keepdims=True)
    return values / np.where(totals == 0, 1, totals)
