"""Vectorized scoring for a fitted gradient-boosted model, with its trees stored as arrays.

Spark ML traverses node objects one row at a time, and every task has to rebuild those objects.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from freshet.models.descent import TreeTraverser, by_feature, coalesce_batches
from freshet.models.forest import flatten_nodes, read_tree_nodes, tree_arrays
from freshet.sources.workspace import temporary_folder


@dataclass(frozen=True)
class BoostedTrees:
    """A broadcast of each tree's :func:`tree_arrays` and per-node log-odds contributions."""

    trees: Broadcast

    @classmethod
    def of(cls, spark: SparkSession, model: GBTClassificationModel) -> Self:
        """Extract and broadcast the trees of ``model``. Its log-odds are twice its margin."""
        path = f"{temporary_folder(spark)}/booster"
        trees = []
        model.save(path)
        nodes = (
            flatten_nodes(read_tree_nodes(spark, path), "prediction")
            .toArrow()
            .to_pandas()
        )
        for weight, (_, tree) in zip(
            model.treeWeights, nodes.sort_values("id").groupby("treeID")
        ):
            trees.append((*tree_arrays(tree), 2 * weight * tree.prediction.to_numpy()))
        return cls(spark.sparkContext.broadcast(trees))

    def probability(self, features: Column) -> Column:
        """Return the predicted flood probability for an array column of ``features``."""
        trees = self.trees

        @F.arrow_udf("double")
        def flood_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            traverser = TreeTraverser(trees.value)
            log_odds = [contributions for *_, contributions in trees.value]
            for batch_group in coalesce_batches(batches):
                values = by_feature(pa.concat_arrays(batch_group))
                yield pa.array(traverser.probabilities(values, log_odds))

        return flood_probability(features)
