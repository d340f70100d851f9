"""Leaf-table representation of a boosted ensemble, for analyses that Spark ML does not support.

The table's size depends only on the number and depth of the trees, not on the data volume.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import SparkSession

_EXPLAIN_BATCH_SIZE = 16


@dataclass(frozen=True)
class Leaves:
    """One row per leaf, ordered by tree and left to right. Matrices have one column per feature.

    A record reaches a leaf if every feature is above ``lower`` and at or below ``upper``.
    ``share`` is the fraction of training weight that follows the leaf's path at the splits on
    that feature.
    """

    tree: np.ndarray
    log_odds: np.ndarray
    lower: np.ndarray
    upper: np.ndarray
    share: np.ndarray

    @property
    def expected_log_odds(self) -> float:
        """The SHAP base value: the model's expected output when no feature is known."""
        return float(self.log_odds @ self.share.prod(axis=1))

    def staged_log_odds(
        self, leaf_indices: Iterable[np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Yield the records' log-odds after each boosting round, given per-tree leaf indices."""
        total = 0.0
        for tree_id, indices in enumerate(leaf_indices):
            total = total + self.log_odds[np.searchsorted(self.tree, tree_id) :].take(
                indices
            )
            yield total

    def shapley_values(self, records: np.ndarray) -> np.ndarray:
        """Compute exact feature contributions to each record's log-odds (path-dependent TreeSHAP).

        A leaf's weight is a product with one factor per feature: 0 or 1 if the feature is known,
        otherwise its ``share``. The Shapley value of this game is the integral of the product's
        derivative as all features go from unknown to known (Owen, 1972). The integrand is a
        polynomial, so Gauss-Legendre quadrature is exact.
        """
        depth = int((self.share < 1).sum(axis=1).max())
        points, weights = np.polynomial.legendre.leggauss(max(1, (depth + 1) // 2))
        p_known = (points + 1) / 2
        share = self.share[:, :, None]
        # Factors and their log-derivatives for failed and passed split conditions, indexed by
        # leaf, feature and quadrature point.
        fail_factor = share * (1 - p_known)
        pass_factor = share + (1 - share) * p_known
        fail_slope = -1 / (1 - p_known)
        pass_slope = (1 - share) / pass_factor
        all_fail_product = (
            self.log_odds[:, None] * weights / 2 * fail_factor.prod(axis=1)
        )[:, None]
        log_ratio = np.log(pass_factor / fail_factor)
        slope_diff = (pass_slope - fail_slope).swapaxes(1, 2)

        def explain_batch(batch: np.ndarray) -> np.ndarray:
            passes = (
                (self.lower[:, None] < batch) & (batch <= self.upper[:, None])
            ).astype(float)
            products = all_fail_product * np.exp(passes @ log_ratio)
            common_term = products.sum(axis=0) @ fail_slope
            return common_term[:, None] + (passes * (products @ slope_diff)).sum(axis=0)

        batches = np.array_split(records, 1 + len(records) // _EXPLAIN_BATCH_SIZE)
        return np.concatenate([explain_batch(batch) for batch in batches])


def read_leaves(
    spark: SparkSession, model_path: str, tree_weights: list[float], feature_count: int
) -> Leaves:
    """Read the leaves of a saved ``GBTClassificationModel``. Its log-odds are twice its margin."""
    nodes_df = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
    nodes = {
        (node["treeID"], node["id"]): node for node in nodes_df.toArrow().to_pylist()
    }

    def traverse(node: dict, lower: np.ndarray, upper: np.ndarray, share: np.ndarray):
        tree_id = node["treeID"]
        if node["leftChild"] < 0:
            yield tree_id, 2 * tree_weights[tree_id] * node[
                "prediction"
            ], lower, upper, share
            return
        split_mask = np.arange(feature_count) == node["split"]["featureIndex"]
        (threshold,) = node["split"]["leftCategoriesOrThreshold"]
        left = nodes[tree_id, node["leftChild"]]
        right = nodes[tree_id, node["rightChild"]]
        left_share = left["impurityStats"][0] / (
            left["impurityStats"][0] + right["impurityStats"][0]
        )
        yield from traverse(
            left,
            lower,
            np.where(split_mask, threshold, upper),
            share * left_share**split_mask,
        )
        yield from traverse(
            right,
            np.where(split_mask, threshold, lower),
            upper,
            share * (1 - left_share) ** split_mask,
        )

    ones = np.ones(feature_count)
    roots = [nodes[tree_id, 0] for tree_id in range(len(tree_weights))]
    leaves = [
        leaf
        for root in roots
        for leaf in traverse(root, -np.inf * ones, np.inf * ones, ones)
    ]
    return Leaves(*map(np.array, zip(*leaves)))
