"""Evaluation queries over holdout predictions and metric files in a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from freshet.evaluation import classes, folds, scores
from freshet.sources.tables import read_table
from freshet.sources.workspace import run_folder

_MODEL_KEYS = ("model_name",)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full 4x4 confusion matrix for each risk model."""
    return classes.compute_confusion_counts(
        _read_holdout_classes(spark, data_dir), _MODEL_KEYS
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each risk model's accuracy and its per-class and averaged precision, recall and F1."""
    return classes.compute_class_metrics(
        _read_holdout_classes(spark, data_dir), _MODEL_KEYS
    )


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flood model's confusion counts and metrics at the alarm threshold."""
    return scores.compute_binary_metrics(
        _read_holdout_scores(spark, data_dir), _MODEL_KEYS
    )


def binary_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flood model's per-class and averaged precision, recall and F1."""
    return scores.compute_binary_class_metrics(
        _read_holdout_scores(spark, data_dir), _MODEL_KEYS
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on each flood model's ROC curve."""
    counts = scores.compute_threshold_counts(
        _read_holdout_scores(spark, data_dir), _MODEL_KEYS
    )
    return scores.compute_roc_points(counts, _MODEL_KEYS)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on each flood model's precision-recall curve."""
    counts = scores.compute_threshold_counts(
        _read_holdout_scores(spark, data_dir), _MODEL_KEYS
    )
    return scores.compute_precision_recall_points(counts, _MODEL_KEYS)


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flood model's exact ROC AUC and average precision."""
    return scores.compute_ranking_metrics(
        _read_holdout_scores(spark, data_dir), _MODEL_KEYS
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each flood model's ROC AUC to within 0.0012, without sorting all predictions."""
    return scores.estimate_auc(_read_holdout_scores(spark, data_dir), _MODEL_KEYS)


def fold_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged model's cross-validation fold scores, with mean and standard deviation."""
    flood_scores = folds.auc_by_fold(_read_holdout_scores(spark, data_dir), _MODEL_KEYS)
    risk_scores = folds.compute_weighted_f1_by_fold(
        _read_holdout_classes(spark, data_dir), _MODEL_KEYS
    )
    return flood_scores.unionByName(risk_scores)


def _read_holdout_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_classes")


def _read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")
