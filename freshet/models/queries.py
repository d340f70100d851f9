"""Model jobs over a directory of Parquet sources. Each job trains into its own model store."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.cleaning.datasets import read_daily_weather, read_environment
from freshet.cleaning.features import build_features, add_numeric_features
from freshet.cleaning.weather import DAY_KEY
from freshet.domain import ALARM_THRESHOLD
from freshet.functions.columns import all_not_null
from freshet.models import examples, explain, training
from freshet.models.classifiers import AnomalyBooster, RiskForest
from freshet.models.examples import Examples, empty_without_examples
from freshet.models.store import ModelStore
from freshet.models.training import TrainingResult
from freshet.operators import sampling
from freshet.operators.combine import union_all
from freshet.session import run_concurrently
from freshet.sources.workspace import materialize, run_folder

_RISK_LABEL_SCHEMA = "record_no bigint, status_risiko string"
_FLOOD_LABEL_SCHEMA = "record_no bigint, label_banjir boolean"
_VILLAGE_DAY_SCHEMA = """
    provinsi string, kota_kabupaten string, kecamatan string, kelurahan_desa string,
    latitude double, longitude double, tanggal date, label_banjir boolean
"""
_TEST_RESULT_SCHEMA = "split string, skor_anomali double, test_auc double"
_CV_STATS_SCHEMA = "cv_mean double, cv_std double"


def create_model_store(spark: SparkSession) -> ModelStore:
    """Create an empty model store in the shared directory."""
    return ModelStore(spark, run_folder(spark, "models"))


def risk_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk model's complete examples, with 21 features and the target."""
    return _risk_examples(spark, data_dir).rows


def anomaly_training_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the anomaly training source (monthly features or daily weather) and both sizes."""
    features_df = _features(spark, data_dir)
    daily_df = read_daily_weather(spark, data_dir)
    _, summary_df = examples.choose_anomaly_source(features_df, daily_df)
    return summary_df


def flood_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build seven-record sliding windows per sub-district, each labelled by the next record."""
    return _sequence_examples(spark, data_dir).rows


def class_balance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts and balanced class weights for each training set."""
    return examples.class_balance(build_features(read_environment(spark, data_dir)))


def stratified_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the risk examples 80/20, with exact stratification by class."""
    labels_df = materialize(_risk_labels(spark, data_dir))
    return sampling.stratified_split(labels_df, ["record_no"], "status_risiko")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the risk examples to five stratified folds."""
    labels_df = materialize(_risk_labels(spark, data_dir))
    return sampling.assign_stratified_folds(labels_df, ["record_no"], "status_risiko")


def stable_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the risk examples roughly 80/20, keeping assignments stable as the data grows."""
    return sampling.stable_split(_risk_labels(spark, data_dir), ["record_no"])


def sequence_three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the sequences into train, validation and test sets, stratified by flood label."""
    labels_df = _sequence_examples(spark, data_dir).rows.select(
        "record_no", "label_banjir"
    )
    shares = training.SEQUENCE_SHARES
    return sampling.stratified_split(
        materialize(labels_df), ["record_no"], "label_banjir", *shares
    )


@empty_without_examples(
    f"{_RISK_LABEL_SCHEMA}, split string, prediksi_risiko string, test_accuracy double"
)
def risk_forest_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the risk forest, then predict every example's risk level."""
    result = training.train_risk_model(
        _risk_examples(spark, data_dir), create_model_store(spark)
    )
    accuracy = _metric_column(result.metrics["accuracy"], "test_accuracy")
    scored_df = result.model.score(result.examples.rows)
    return scored_df.select(
        "record_no", "status_risiko", "split", "prediksi_risiko", accuracy
    )


@empty_without_examples(
    f"{_RISK_LABEL_SCHEMA}, fold int, prediksi_risiko string, fold_f1 double, {_CV_STATS_SCHEMA}"
)
def risk_cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold risk levels and per-fold weighted F1 from five-fold cross-validation."""
    validation = training.cross_validate_risk_model(_risk_examples(spark, data_dir))
    return _fold_report(
        validation, "status_risiko", F.col("prediksi_risiko"), "fold_f1"
    )


@empty_without_examples(f"{_FLOOD_LABEL_SCHEMA}, {_TEST_RESULT_SCHEMA}")
def anomaly_booster_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the anomaly booster on monthly features; score every example."""
    result = training.train_anomaly_model(
        _anomaly_examples(spark, data_dir), create_model_store(spark)
    )
    return _scored_examples(result, "skor_anomali", result.metrics["auc_roc"])


@empty_without_examples(f"{_VILLAGE_DAY_SCHEMA}, {_TEST_RESULT_SCHEMA}")
def weather_anomaly_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the anomaly booster on daily weather only; score every example."""
    daily_examples = examples.weather_examples(_daily_measures(spark, data_dir))
    result = training.train_anomaly_model(daily_examples, create_model_store(spark))
    return _scored_examples(result, "skor_anomali", result.metrics["auc_roc"])


@empty_without_examples(
    f"{_FLOOD_LABEL_SCHEMA}, fold int, skor_anomali double, fold_auc double, {_CV_STATS_SCHEMA}"
)
def anomaly_cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold anomaly scores and per-fold ROC AUC from five-fold cross-validation."""
    validation = training.cross_validate_anomaly_model(
        _anomaly_examples(spark, data_dir)
    )
    return _fold_report(
        validation, "label_banjir", F.col("score").alias("skor_anomali"), "fold_auc"
    )


def sequence_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the sequence model, then score every sequence."""
    result = training.train_sequence_model(
        _sequence_examples(spark, data_dir), create_model_store(spark)
    )
    return _scored_examples(result, "prob_banjir", result.metrics["auc"])


@empty_without_examples(
    "model_kind string, feature string, importance double, rank_no int, charted boolean"
)
def model_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the forest and the booster, and rank each model's features by importance."""
    store = create_model_store(spark)
    results = run_concurrently(
        spark,
        partial(training.train_risk_model, _risk_examples(spark, data_dir), store),
        partial(
            training.train_anomaly_model, _anomaly_examples(spark, data_dir), store
        ),
    )
    return union_all(
        explain.split_importance(spark, result.model) for result in results
    )


@empty_without_examples(
    "feature string, base_auc double, shuffled_auc double, auc_drop double, rank_no int"
)
def anomaly_permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the booster and measure the drop in test ROC AUC when each feature is permuted."""
    result = training.train_anomaly_model(
        _anomaly_examples(spark, data_dir), create_model_store(spark)
    )
    test_examples = training.side(result.examples, sampling.TEST)
    return explain.permutation_importance(result.model, test_examples)


@empty_without_examples(
    "record_no bigint, skor_anomali double, base_value double, feature string, "
    "feature_value double, contribution double, mean_abs_contribution double, rank_no int"
)
def anomaly_shapley_values(
    spark: SparkSession, data_dir: str, records: int = explain.EXPLANATION_SAMPLE_SIZE
) -> DataFrame:
    """Train the booster and compute exact Shapley values for a sample of the test set."""
    store = create_model_store(spark)
    result = training.train_anomaly_model(_anomaly_examples(spark, data_dir), store)
    sample = training.side(result.examples, sampling.TEST).sample(records)
    leaves = explain.load_leaves(store, result.model)
    return explain.shapley_contributions(result.model, leaves, sample)


@empty_without_examples(
    "round_no int, train_rows bigint, test_rows bigint, train_auc double, test_auc double"
)
def booster_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the booster and compute train and test ROC AUC after each boosting round."""
    store = create_model_store(spark)
    result = training.train_anomaly_model(_anomaly_examples(spark, data_dir), store)
    leaves = explain.load_leaves(store, result.model)
    return explain.learning_curve(result.model, leaves, result.examples)


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_numeric_features(read_environment(spark, data_dir))


def _daily_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read daily weather without the most frequent sky condition, to avoid sorting all readings."""
    return read_daily_weather(spark, data_dir).select(
        *DAY_KEY, *examples.WEATHER_FEATURES
    )


def _risk_examples(spark: SparkSession, data_dir: str) -> Examples:
    return examples.risk_examples(build_features(read_environment(spark, data_dir)))


def _risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return risk example IDs and labels. Land cover is never null, so encoding it is skipped."""
    is_complete = all_not_null(
        sorted(set(examples.RISK_FEATURES) - set(examples.LANDCOVER_FEATURES))
    )
    return (
        _features(spark, data_dir)
        .where(is_complete)
        .select("record_no", "status_risiko")
    )


def _anomaly_examples(spark: SparkSession, data_dir: str) -> Examples:
    return examples.anomaly_examples(_features(spark, data_dir))


def _sequence_examples(spark: SparkSession, data_dir: str) -> Examples:
    return examples.sequence_examples(_features(spark, data_dir))


def _metric_column(value: float | None, name: str) -> Column:
    return F.lit(value).cast("double").alias(name)


def _scored_examples(
    result: TrainingResult, score_name: str, test_auc: float | None
) -> DataFrame:
    id_and_label_cols = dict.fromkeys((*result.examples.ids, result.examples.target))
    return result.model.score(result.examples.rows).select(
        *id_and_label_cols,
        "split",
        F.col("score").alias(score_name),
        _metric_column(test_auc, "test_auc"),
    )


def _fold_report(
    validation: training.CrossValidationResult,
    target: str,
    prediction: Column,
    score_name: str,
) -> DataFrame:
    return validation.predictions.select(
        "record_no",
        target,
        "fold",
        prediction,
        F.col("fold_score").alias(score_name),
        _metric_column(validation.mean, "cv_mean"),
        _metric_column(validation.std, "cv_std"),
    )
