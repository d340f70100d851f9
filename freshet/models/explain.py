"""Feature importance for the tree models, plus the booster's Shapley values and learning curve."""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshet.domain import SEED
from freshet.evaluation.bands import auc_by_variant
from freshet.evaluation.scores import compute_curve_areas
from freshet.functions.columns import alias_columns
from freshet.models import leaves as leaves_module
from freshet.models.classifiers import AnomalyBooster, RiskForest, feature_values
from freshet.models.descent import TreeTraverser, by_feature, coalesce_batches
from freshet.models.examples import Examples
from freshet.models.leaves import Leaves, read_leaves
from freshet.models.store import ModelStore
from freshet.operators.combine import constant_rows
from freshet.operators.picking import rank_top_n
from freshet.operators.sampling import TEST, TRAIN, shuffle_within_strata
from freshet.sources.workspace import materialize

# Pickle the leaves module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(leaves_module)

MAX_CHART_FEATURES = 15
EXPLANATION_SAMPLE_SIZE = 500
_CURVE_EDGES = 2000
# Bin edges are binary-searched in the sorted scores, which pays off when scores far outnumber edges.
_BATCHES_PER_SORT = 8
# Each task ranks one score band at a time; band boundaries are estimated from a sample.
_ROWS_PER_BAND, _SAMPLED_PER_BAND = 200_000, 32


def split_importance(
    spark: SparkSession, model: RiskForest | AnomalyBooster
) -> DataFrame:
    """Rank a tree model's features by their share of the total split gain."""
    importances = zip(
        model.features, model.model.featureImportances.toArray().tolist(), strict=True
    )
    importance_df = constant_rows(
        spark, importances, "feature string, importance double"
    )
    return rank_top_n(
        importance_df, "importance", "feature", len(model.features)
    ).select(
        F.lit(model.kind).alias("model_kind"),
        "*",
        (F.col("rank_no") <= MAX_CHART_FEATURES).alias("charted"),
    )


def permutation_importance(
    model: AnomalyBooster, test: Examples, seed: int = SEED
) -> DataFrame:
    """Rank features by the drop in ROC AUC when each is permuted across all ``test`` rows.

    The rows are numbered in two independent random orders and self-joined on the row number, so the
    permutation spans all partitions. All variants are then scored in one pass.
    """
    features = model.features
    aucs = _compute_permutation_aucs(model, test, seed)
    auc_drops_df = constant_rows(
        test.rows.sparkSession,
        [
            (name, aucs.get(0), aucs.get(variant))
            for variant, name in enumerate(features, start=1)
        ],
        "feature string, base_auc double, shuffled_auc double",
    ).withColumn("auc_drop", F.col("base_auc") - F.col("shuffled_auc"))
    return rank_top_n(auc_drops_df, "auc_drop", "feature", len(features))


def load_leaves(store: ModelStore, model: AnomalyBooster) -> Leaves:
    """Load the leaf table of ``model``, which must be the store's current booster."""
    path = f"{store.folder(model.kind)}/model"
    return read_leaves(store.spark, path, model.model.treeWeights, len(model.features))


def shapley_contributions(
    model: AnomalyBooster, leaves: Leaves, records: Examples
) -> DataFrame:
    """Return the exact Shapley ``contribution`` in log-odds, one row per record and feature.

    ``base_value`` plus a record's contributions equals the log-odds of its ``skor_anomali``. Each
    row also includes the feature's mean absolute contribution and its rank by that metric.
    """
    num_cores = records.rows.sparkSession.sparkContext.defaultParallelism

    @F.pandas_udf("array<double>")
    def compute_contributions(values: pd.Series) -> pd.Series:
        return pd.Series(list(leaves.shapley_values(np.stack(values))))

    repartitioned_df = records.rows.repartition(num_cores, *records.ids)
    contributions_df = materialize(
        model.score(repartitioned_df)
        .withColumn("feature", F.lit(list(model.features)))
        .withColumn("feature_value", F.array(*model.features).cast("array<double>"))
        .withColumn("contribution", compute_contributions("feature_value"))
        .select(
            *records.ids,
            F.col("score").alias("skor_anomali"),
            F.lit(leaves.expected_log_odds).alias("base_value"),
            F.inline(F.arrays_zip("feature", "feature_value", "contribution")),
        )
    )
    importance_df = contributions_df.groupBy("feature").agg(
        F.avg(F.abs("contribution")).alias("mean_abs_contribution")
    )
    ranks_df = rank_top_n(
        importance_df, "mean_abs_contribution", "feature", len(model.features)
    )
    joined_df = contributions_df.join(F.broadcast(ranks_df), "feature")
    return joined_df.select(
        *contributions_df.columns, "mean_abs_contribution", "rank_no"
    )


def learning_curve(
    model: AnomalyBooster, leaves: Leaves, dataset: Examples
) -> DataFrame:
    """Compute ROC AUC on the full train and test splits after each boosting round.

    Each row traverses the trees once, and each task builds a score histogram per round. Bin edges
    come from sampled scores, so bins are roughly equal-frequency even for skewed scores, and each
    edge gets its own bin to preserve ties. Only pairs within the same bin are approximated, which
    changes the AUC by less than 0.001.
    """
    num_cores = dataset.rows.sparkSession.sparkContext.defaultParallelism
    trees = model.arrays.trees
    values = feature_values(model.features).alias("values")

    def predict_staged(
        traverser: TreeTraverser, records: pa.ChunkedArray
    ) -> Iterator[np.ndarray]:
        tree_nodes = zip(
            trees.value, traverser.leaves(by_feature(records.combine_chunks()))
        )
        return leaves.staged_log_odds(
            leaf_ids.take(nodes) for (*_, leaf_ids, _), nodes in tree_nodes
        )

    sample = dataset.sample(_CURVE_EDGES).rows.select(values).toArrow()["values"]
    edges = [
        np.unique([-np.inf, *scores, *np.nextafter(scores, np.inf), np.inf])
        for scores in predict_staged(TreeTraverser(trees.value), sample)
    ]

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        traverser = TreeTraverser(trees.value)
        counts = np.zeros((len(edges), 4, 2 * _CURVE_EDGES + 1), np.int64)
        while chunk := list(islice(batches, _BATCHES_PER_SORT)):
            table = pa.Table.from_batches(chunk).sort_by("kind")
            group_ends = np.searchsorted(table["kind"].to_numpy(), [1, 2, 3])
            for hists, bins, scores in zip(
                counts, edges, predict_staged(traverser, table["values"])
            ):
                for hist, group_scores in zip(hists, np.split(scores, group_ends)):
                    hist[: len(bins) - 1] += np.diff(
                        np.sort(group_scores).searchsorted(bins)
                    )
        negatives = counts[:, ::2]
        positives = counts[:, 1::2]
        nonempty = np.nonzero(negatives + positives)
        column_names = ["index", "is_test", "bin", "floods", "others"]
        yield pa.record_batch(
            [*nonempty, positives[nonempty], negatives[nonempty]], column_names
        )

    df = dataset.rows
    if df.rdd.getNumPartitions() < num_cores:
        df = df.repartition(num_cores, *dataset.ids)
    group_id = 2 * (F.col("split") == TEST).cast("int") + F.col(dataset.target).cast(
        "int"
    )
    split_name = F.when(F.col("is_test") == 1, TEST).otherwise(TRAIN)
    cumulative_window = Window.partitionBy("index", "split").orderBy(F.desc("bin"))
    bins_df = (
        df.select(group_id.alias("kind"), values)
        .mapInArrow(
            build_histograms,
            "index long, is_test long, bin long, floods long, others long",
        )
        .groupBy("index", split_name.alias("split"), "bin")
        .agg(*alias_columns({label: F.sum(label) for label in ("floods", "others")}))
        .withColumn("true_pos", F.sum("floods").over(cumulative_window))
        .withColumn("false_pos", F.sum("others").over(cumulative_window))
    )
    metrics_df = compute_curve_areas(bins_df, ["index", "split"])

    def pivot_split(name: str, value: Column) -> Column:
        return F.max(F.when(F.col("split") == name, value))

    row_count = F.col("positives") + F.col("negatives")
    sizes = {
        f"{name}_rows": F.zeroifnull(pivot_split(name, row_count))
        for name in (TRAIN, TEST)
    }
    aucs = {
        f"{name}_auc": pivot_split(name, F.col("roc_auc")) for name in (TRAIN, TEST)
    }
    round_no = (F.col("index") + 1).cast("int").alias("round_no")
    return metrics_df.groupBy(round_no).agg(*alias_columns(sizes | aucs))


def _compute_permutation_aucs(
    model: AnomalyBooster, test: Examples, seed: int
) -> dict[int, float]:
    """Return ROC AUC by variant: 0 is the unpermuted baseline, and n permutes the nth feature."""
    num_bands = math.ceil(test.rows.count() / _ROWS_PER_BAND)
    if not num_bands:
        return {}
    trees = model.arrays.trees
    values = feature_values(model.features)

    def score_variants(
        traverser: TreeTraverser, base: np.ndarray, shuffled: np.ndarray
    ) -> Iterator[np.ndarray]:
        log_odds = [node_values for *_, node_values in trees.value]
        yield traverser.probabilities(base, log_odds)
        for index, replacement in enumerate(shuffled):
            permuted = base.copy()
            permuted[index] = replacement
            yield traverser.probabilities(permuted, log_odds)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        traverser = TreeTraverser(trees.value)
        for chunk in coalesce_batches(batches):
            labels, *inputs = (
                col.combine_chunks() for col in pa.Table.from_batches(chunk).columns
            )
            is_flood = labels.to_numpy(zero_copy_only=False)
            for variant, scores in enumerate(
                score_variants(traverser, *map(by_feature, inputs))
            ):
                yield variant, scores, is_flood

    (sampled,) = (
        test.sample(num_bands * _SAMPLED_PER_BAND).rows.select(values).toArrow().columns
    )
    sample = by_feature(sampled.combine_chunks())
    edges = [
        np.sort(scores)[_SAMPLED_PER_BAND::_SAMPLED_PER_BAND]
        for scores in score_variants(
            TreeTraverser(trees.value), sample, np.roll(sample, 1, axis=1)
        )
    ]
    label = F.col(test.target).cast("int")
    base_df = shuffle_within_strata(test.rows, test.ids, [], seed).withColumn(
        "own", values
    )
    shuffled_df = shuffle_within_strata(test.rows, test.ids, [], seed + 1).select(
        "draw", values.alias("donor")
    )
    paired_df = base_df.join(shuffled_df, "draw").where(label.isin(0, 1))
    eval_df = paired_df.select((label == 1).alias("flooded"), "own", "donor")
    return dict(auc_by_variant(eval_df, score_batches, edges).collect())
