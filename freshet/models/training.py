"""End-to-end model training: split, fit, evaluate on a holdout set, and publish."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.evaluation import classes, scores
from freshet.evaluation.folds import auc_by_fold, compute_weighted_f1_by_fold
from freshet.models.classifiers import AnomalyBooster, RiskForest, SequenceRegression
from freshet.models.examples import Examples, NoExamples, TooFewExamples
from freshet.models.explain import split_importance
from freshet.models.sequences import WINDOW
from freshet.models.store import ModelStore, StorableModel
from freshet.operators.combine import constant_rows, union_all
from freshet.operators.sampling import (
    FOLDS,
    TEST,
    TRAIN,
    VALIDATION,
    assign_stratified_folds,
    stratified_split,
)
from freshet.session import map_concurrently, run_concurrently
from freshet.sources.workspace import materialize

log = logging.getLogger(__name__)

# Sequence split: the test fraction, then the validation fraction of the remaining rows.
SEQUENCE_SHARES = (0.15, 0.18)

Metrics = dict[str, float | None]
FitFn = Callable[[Examples], StorableModel]
EvaluateFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TrainingResult:
    """A published model, its examples with their ``split`` column, and its metrics."""

    model: StorableModel
    examples: Examples
    metrics: Metrics


@dataclass(frozen=True)
class CrossValidationResult:
    """Out-of-fold predictions with ``fold`` and ``fold_score``, plus the score's mean and std."""

    predictions: DataFrame
    mean: float | None
    std: float | None


def hold_out(
    examples: Examples, test_share: float = 0.2, validation_share: float = 0.0
) -> Examples:
    """Add a stratified ``split`` column to the examples and materialize the result.

    The input is also materialized because splitting scans it several times.
    """
    shares = (test_share, validation_share)
    split_df = stratified_split(
        materialize(examples.rows), examples.ids, examples.target, *shares
    )
    return examples.with_rows(materialize(split_df))


def hold_out_sequences(examples: Examples) -> Examples:
    """Split sequences into train, validation and test sets. Raise ``NoExamples`` if empty."""
    dataset = hold_out(examples, *SEQUENCE_SHARES)
    if dataset.rows.isEmpty():
        raise NoExamples(
            f"no sequence can be made: no sub-district has more than {WINDOW} records"
        )
    return dataset


def side(examples: Examples, split_name: str) -> Examples:
    """Filter the examples to the given split."""
    return examples.where(F.col("split") == split_name)


def train_risk_model(
    examples: Examples, store: ModelStore, folds: int = 0, **params
) -> TrainingResult:
    """Train and publish the risk forest, cross-validating concurrently if ``folds`` is set."""
    fit = partial(RiskForest.fit, **params)
    dataset = hold_out(examples)
    model, cv_stats = _fit_and_validate(dataset, fit, _f1_by_fold, folds)
    predictions_df = _as_predictions(model.score(side(dataset, TEST).rows))
    test_df = materialize(predictions_df.select("actual", "predicted"))
    report_df = classes.compute_class_metrics(test_df)
    class_metrics = {row.class_name: row.asDict() for row in report_df.collect()}
    metrics = {
        "accuracy": class_metrics.get("macro", {}).get("accuracy"),
        "f1_weighted": class_metrics.get("weighted", {}).get("f1"),
        "f1_macro": class_metrics.get("macro", {}).get("f1"),
        **dict(zip(("cv_mean", "cv_std"), cv_stats)),
    }
    reports = {
        "confusion_matrix": classes.compute_confusion_counts(test_df),
        "class_report": report_df,
        "feature_importance": split_importance(store.spark, model),
    }
    return _publish(store, model, dataset, metrics, reports)


def train_anomaly_model(
    examples: Examples, store: ModelStore, folds: int = 0, **params
) -> TrainingResult:
    """Train and publish the anomaly booster, cross-validating concurrently if ``folds`` is set."""
    fit = partial(AnomalyBooster.fit, **params)
    dataset = hold_out(examples)
    model, cv_stats = _fit_and_validate(dataset, fit, auc_by_fold, folds)
    test_metrics, reports = _evaluate_flood_model(model, dataset)
    metrics = {
        "accuracy": test_metrics["accuracy"],
        "f1": test_metrics["f1"],
        "auc_roc": test_metrics["roc_auc"],
        "avg_precision": test_metrics["average_precision"],
        **dict(zip(("cv_auc_mean", "cv_auc_std"), cv_stats)),
    }
    reports["feature_importance"] = split_importance(store.spark, model)
    return _publish(store, model, dataset, metrics, reports)


def train_sequence_model(examples: Examples, store: ModelStore) -> TrainingResult:
    """Train and publish the sequence model. The validation set is used only for model selection."""
    dataset = hold_out_sequences(examples)
    model = SequenceRegression.fit(
        side(dataset, TRAIN), validation=side(dataset, VALIDATION)
    )
    return publish_forecaster(store, model, dataset)


def publish_forecaster(
    store: ModelStore,
    model: StorableModel,
    dataset: Examples,
    **extra_reports: DataFrame,
) -> TrainingResult:
    """Evaluate a fitted sequence model and publish it with its metrics and reports."""
    test_metrics, reports = _evaluate_flood_model(model, dataset)
    metrics = {
        "accuracy": test_metrics["accuracy"],
        "f1": test_metrics["f1"],
        "auc": test_metrics["roc_auc"],
    }
    return _publish(store, model, dataset, metrics, reports | extra_reports)


def cross_validate_risk_model(
    examples: Examples, folds: int = FOLDS, **params
) -> CrossValidationResult:
    """Compute the risk forest's out-of-fold predictions and per-fold weighted F1."""
    materialized = examples.with_rows(materialize(examples.rows))
    return _cross_validate(
        materialized, partial(RiskForest.fit, **params), _f1_by_fold, folds
    )


def cross_validate_anomaly_model(
    examples: Examples, folds: int = FOLDS, **params
) -> CrossValidationResult:
    """Compute the anomaly booster's out-of-fold predictions and per-fold ROC AUC."""
    materialized = examples.with_rows(materialize(examples.rows))
    return _cross_validate(
        materialized, partial(AnomalyBooster.fit, **params), auc_by_fold, folds
    )


def _evaluate_flood_model(
    model: StorableModel, dataset: Examples
) -> tuple[dict, dict[str, DataFrame]]:
    """Evaluate a flood model on the test set and return its metrics and reports."""
    test_df = materialize(
        model.score(side(dataset, TEST).rows).select(dataset.target, "score")
    )
    metrics_df = scores.compute_binary_metrics(test_df)
    counts_df = scores.compute_threshold_counts(test_df)
    binary_metrics, curve_areas = run_concurrently(
        test_df.sparkSession,
        metrics_df.first,
        scores.compute_curve_areas(counts_df).first,
    )
    reports = {
        "alarm_outcomes": metrics_df,
        "class_report": scores.compute_binary_class_metrics(test_df),
        "roc_curve": scores.compute_roc_points(counts_df),
        "precision_recall_curve": scores.compute_precision_recall_points(counts_df),
    }
    return binary_metrics.asDict() | curve_areas.asDict(), reports


def _publish(
    store: ModelStore,
    model: StorableModel,
    dataset: Examples,
    metrics: Metrics,
    reports: Mapping[str, DataFrame],
) -> TrainingResult:
    store.publish(model, metrics, reports)
    log.info("%s model published with %s", model.kind, metrics)
    return TrainingResult(model, dataset, metrics)


def _cross_validate(
    examples: Examples, fit: FitFn, evaluate: EvaluateFn, folds: int
) -> CrossValidationResult:
    spark = examples.rows.sparkSession
    folds_df = materialize(
        assign_stratified_folds(examples.rows, examples.ids, examples.target, folds)
    )
    (nonempty_folds,) = folds_df.agg(F.collect_set("fold")).first()
    if not nonempty_folds:
        raise NoExamples("there are no complete examples to cross-validate on")
    if len(nonempty_folds) < 2:
        raise TooFewExamples(
            "cross-validation needs a class with at least two examples"
        )

    def predict_fold(fold: int) -> DataFrame:
        model = fit(examples.with_rows(folds_df.where(F.col("fold") != fold)))
        return materialize(
            model.score(folds_df.where(F.col("fold") == fold)).drop(*examples.features)
        )

    predictions_df = union_all(
        map_concurrently(spark, predict_fold, sorted(nonempty_folds))
    )
    metrics = evaluate(predictions_df).collect()
    fold_scores = [(row.fold, row.fold_score) for row in metrics]
    scores_df = F.broadcast(
        constant_rows(spark, fold_scores, "fold int, fold_score double")
    )
    return CrossValidationResult(
        predictions_df.join(scores_df, "fold"), metrics[0].cv_mean, metrics[0].cv_std
    )


def _fit_and_validate(
    dataset: Examples, fit: FitFn, evaluate: EvaluateFn, folds: int
) -> tuple[StorableModel, tuple]:
    """Fit a model on the training set, cross-validating concurrently if ``folds`` is set.

    Returns the model and the cross-validation ``(mean, std)``, which is empty if skipped.
    """

    def compute_cv_stats() -> tuple:
        if not folds:
            return ()
        try:
            cv_result = _cross_validate(dataset, fit, evaluate, folds)
        except TooFewExamples as exc:
            log.warning("not cross-validated: %s", exc)
            return ()
        return cv_result.mean, cv_result.std

    return tuple(
        run_concurrently(
            dataset.rows.sparkSession,
            partial(fit, side(dataset, TRAIN)),
            compute_cv_stats,
        )
    )


def _as_predictions(scored: DataFrame) -> DataFrame:
    return scored.withColumnsRenamed(
        {"status_risiko": "actual", "prediksi_risiko": "predicted"}
    )


def _f1_by_fold(scored: DataFrame) -> DataFrame:
    return compute_weighted_f1_by_fold(_as_predictions(scored))
