"""Per-fold cross-validation scores, with their mean and standard deviation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freshet.evaluation.classes import compute_class_metrics
from freshet.evaluation.scores import compute_ranking_metrics


def auc_by_fold(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ROC AUC per ``fold``. The score is null for a fold with only one class."""
    fold_scores = compute_ranking_metrics(
        _drop_null_folds(scored), [*keys, "fold"]
    ).withColumns(
        {
            "cases": F.col("positives") + F.col("negatives"),
            "fold_score": F.col("roc_auc"),
        }
    )
    return _add_cv_stats(fold_scores, "roc_auc", keys)


def compute_weighted_f1_by_fold(
    predictions: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute F1 per ``fold``, weighted by class support."""
    fold_scores = (
        compute_class_metrics(_drop_null_folds(predictions), [*keys, "fold"])
        .where(F.col("class_name") == "weighted")
        .withColumnsRenamed({"support": "cases", "f1": "fold_score"})
    )
    return _add_cv_stats(fold_scores, "f1_weighted", keys)


def _drop_null_folds(df: DataFrame) -> DataFrame:
    return df.where(F.col("fold").isNotNull())


def _add_cv_stats(
    fold_scores: DataFrame, metric: str, keys: Sequence[str]
) -> DataFrame:
    """Add the mean and population standard deviation. The window holds only one row per fold."""
    cv_window = Window.partitionBy(*keys)
    return fold_scores.select(
        F.lit(metric).alias("metric"),
        *keys,
        "fold",
        "cases",
        "fold_score",
        F.avg("fold_score").over(cv_window).alias("cv_mean"),
        F.stddev_pop("fold_score").over(cv_window).alias("cv_std"),
    )
