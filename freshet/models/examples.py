"""The examples that each model learns from, and how their classes are balanced."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import wraps

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from freshet.cleaning import weather
from freshet.cleaning.environment import MEASURE_RANGES
from freshet.cleaning.features import RAIN_FEATURES
from freshet.cleaning.landcover import indicator_column
from freshet.domain import RISK_LEVELS
from freshet.functions.columns import all_not_null
from freshet.functions.levels import risk_ordinal
from freshet.models.sequences import STEP_FEATURES, labelled_windows
from freshet.operators.combine import constant_rows
from freshet.operators.sampling import sample_fixed_size
from freshet.session import map_concurrently

log = logging.getLogger(__name__)

# The features of each model, in the order in which it sees them.
LANDCOVER_FEATURES = (
    "lc_built_up",
    "lc_tree_cover",
    "lc_cropland",
    "lc_permanent_water_bodies",
    "lc_unknown",
)
RISK_FEATURES = (
    *MEASURE_RANGES,
    "bulan",
    "musim_encoded",
    *RAIN_FEATURES,
    *LANDCOVER_FEATURES,
    "risiko_index",
)
ANOMALY_FEATURES = (
    "avg_rainfall",
    "max_rainfall",
    "rolling_avg_3",
    "rolling_avg_7",
    "elevation",
    "slope",
    "ndvi",
    "soil_moisture",
    "musim_encoded",
    "hujan_lag1",
    "hujan_lag3",
    "risiko_index",
)
WEATHER_FEATURES = tuple(weather.MEASURE_RANGES)

FLOOD_LABEL = "label_banjir"
# The anomaly model needs more monthly records than this to prefer them to the daily weather.
MIN_MONTHLY_RECORDS = 50


class TooFewExamples(ValueError):
    """The examples don't suffice for what was asked."""


class NoExamples(TooFewExamples):
    """There is nothing to train a model on."""


def empty_without_examples(schema: str) -> Callable[[Callable], Callable]:
    """Let a job that trains a model return no rows, in ``schema``, if it has no examples."""

    def decorate(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(job)
        def run(spark: SparkSession, *arguments, **options) -> DataFrame:
            try:
                return job(spark, *arguments, **options)
            except NoExamples as reason:
                log.warning("%s has no rows: %s", job.__name__, reason)
                return constant_rows(spark, [], schema)

        return run

    return decorate


def train_if_possible(train: Callable[..., object], *arguments) -> bool:
    """Run a training and say whether it had examples. One without any is logged and skipped."""
    try:
        train(*arguments)
    except NoExamples as reason:
        log.warning("a model is skipped: %s", reason)
        return False
    return True


@dataclass(frozen=True)
class Examples:
    """Rows identified by ``ids``, from whose ``features`` a model is to predict ``target``."""

    rows: DataFrame
    features: tuple[str, ...]
    target: str = FLOOD_LABEL
    ids: tuple[str, ...] = ("record_no",)

    def with_rows(self, rows: DataFrame) -> "Examples":
        """The same task on other rows."""
        return replace(self, rows=rows)

    def where(self, condition: Column) -> "Examples":
        """The examples that meet a condition."""
        return self.with_rows(self.rows.where(condition))

    def sample(self, size: int) -> "Examples":
        """A repeatable random choice of ``size`` examples, or all if there are fewer."""
        return self.with_rows(sample_fixed_size(self.rows, self.ids, size))

    def class_sizes(self) -> dict[object, int]:
        """The number of examples of each class that occurs. A target has at most four."""
        return dict(self.rows.groupBy(self.target).count().collect())


def with_risk_features(features: DataFrame) -> DataFrame:
    """The rows of a feature table that the risk model can score, with its land-cover columns."""
    indicators = {name: indicator_column(name) for name in LANDCOVER_FEATURES}
    return features.withColumns(indicators).where(all_not_null(RISK_FEATURES))


def risk_examples(features: DataFrame) -> Examples:
    """Complete records with their risk level, also coded from 0 as ``class_index``."""
    class_index = risk_ordinal(F.col("status_risiko")).alias("class_index")
    rows = with_risk_features(features).select(
        "record_no", *RISK_FEATURES, "status_risiko", class_index
    )
    return Examples(rows, RISK_FEATURES, target="status_risiko")


def anomaly_examples(features: DataFrame) -> Examples:
    """Complete monthly records with their flood label."""
    return _complete_cases(features, ANOMALY_FEATURES, ("record_no",))


def weather_examples(daily: DataFrame) -> Examples:
    """Complete village-days with their flood label."""
    return _complete_cases(daily, WEATHER_FEATURES, weather.DAY_KEY)


def sequence_examples(features: DataFrame) -> Examples:
    """Each record's flood label with the ``history`` before it."""
    return Examples(labelled_windows(features), STEP_FEATURES)


def choose_anomaly_source(
    features: DataFrame, daily: DataFrame
) -> tuple[Examples, DataFrame]:
    """The anomaly model's examples, and an account of both candidate sources.

    The monthly features are chosen unless they are very few or no more than the weather rows.
    """
    spark = features.sparkSession
    sources = ((features, ANOMALY_FEATURES), (daily, WEATHER_FEATURES))
    monthly, by_day = map_concurrently(
        spark, lambda source: _profile_source(*source), sources
    )
    use_monthly = monthly.row_count > max(MIN_MONTHLY_RECORDS, by_day.row_count)
    account = constant_rows(
        spark,
        [("features", *monthly, use_monthly), ("weather", *by_day, not use_monthly)],
        "source_name string, feature_count int, row_count bigint, examples bigint, "
        "positives bigint, chosen boolean",
    )
    return (
        anomaly_examples(features) if use_monthly else weather_examples(daily)
    ), account


def balanced_weights(sizes: Mapping[object, int]) -> dict[object, float]:
    """Weights that give every class that occurs the same total."""
    return {
        name: sum(sizes.values()) / (len(sizes) * size) for name, size in sizes.items()
    }


def flood_weights(sizes: Mapping[object, int]) -> dict[object, float]:
    """Weights that make the floods together count as much as all other examples."""
    return {False: 1.0, True: sizes.get(False, 0) / sizes.get(True, 1)}


def class_balance(features: DataFrame) -> DataFrame:
    """Each task's classes with their size, share and training weight, empty classes included."""
    binary = {"0": False, "1": True}
    tasks = {
        "risk": (
            risk_examples,
            {level: level for level in RISK_LEVELS},
            balanced_weights,
        ),
        "anomaly": (anomaly_examples, binary, flood_weights),
        "sequence": (sequence_examples, binary, flood_weights),
    }

    def describe(task: str) -> list[tuple]:
        examples_of, classes, weigh = tasks[task]
        sizes = examples_of(features).class_sizes()
        total, weights = sum(sizes.values()), weigh(sizes)
        counted = [
            (name, sizes.get(value, 0), weights.get(value))
            for name, value in classes.items()
        ]
        return [
            (task, name, size, 100 * size / total if total else None, weight)
            for name, size, weight in counted
        ]

    spark = features.sparkSession
    return constant_rows(
        spark,
        [row for rows in map_concurrently(spark, describe, tasks) for row in rows],
        "task string, class_name string, examples bigint, share_percent double, weight double",
    )


def _available_features(rows: DataFrame, features: Sequence[str]) -> tuple[str, ...]:
    columns = set(rows.columns)
    return tuple(name for name in features if name in columns)


def _complete_cases(
    rows: DataFrame, wanted: Sequence[str], ids: tuple[str, ...]
) -> Examples:
    features = _available_features(rows, wanted)
    if not features:
        raise ValueError(
            f"the training data has none of the features {', '.join(wanted)}"
        )
    if FLOOD_LABEL not in rows.columns:
        raise ValueError(f"the training data lacks the label {FLOOD_LABEL}")
    columns = dict.fromkeys((*ids, *features, FLOOD_LABEL))
    return Examples(
        rows.where(all_not_null(features)).select(*columns), features, ids=ids
    )


def _profile_source(rows: DataFrame, wanted: Sequence[str]) -> Row:
    features = _available_features(rows, wanted)
    flooded = F.col(FLOOD_LABEL) if FLOOD_LABEL in rows.columns else F.lit(False)
    return rows.agg(
        F.lit(len(features)).alias("feature_count"),
        F.count("*").alias("row_count"),
        F.count_if(all_not_null(features)).alias("examples"),
        F.count_if(all_not_null(features) & flooded).alias("positives"),
    ).first()
