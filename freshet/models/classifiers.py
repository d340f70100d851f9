"""Three Spark ML classifiers with a common fit, score, save and load interface."""

import json
import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar, Self

import numpy as np
from pyspark.ml import Model, Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import PolynomialExpansion, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.domain import RISK_LEVELS, SEED
from freshet.evaluation.scores import compute_ranking_metrics
from freshet.models.bagging import fit_random_forest
from freshet.models.binned import BINNED_PARAMS, BinnedExamples
from freshet.models.boosted_trees import BoostedTrees
from freshet.models.boosting import fit_boosted_trees
from freshet.models.capacity import cores_per_fit, room_for
from freshet.models.examples import (
    Examples,
    NoExamples,
    balanced_weights,
    flood_weights,
)
from freshet.models.forest import Forest, read_tree_nodes
from freshet.operators.combine import union_all
from freshet.session import map_concurrently
from freshet.sources import files
from freshet.sources.workspace import (
    checkpoint_to_shared_folder,
    materialize,
    temporary_folder,
)

FOREST_NODES_SETTING = "spark.freshet.maxForestNodes"
# Enough for 200 full trees of depth 15.
_DEFAULT_FOREST_NODES = 200 * 2**16
_SMALL_FIT_ROWS = 800_000
_SMALL_FIT_PARTITIONS = 8
# Each stage waits for its last task, and multiples of 12 divide evenly across many core counts.
_PARTITION_STEP = 12
# Limit trees per batch, since executors cache several values per row and tree during training.
_ROWS_TIMES_TREES = 100_000_000
_FEWEST_TREES_AT_ONCE = 25
# Spark ML tasks have less startup overhead, but are much slower per row than binned training.
_FEWEST_BINNED_ROWS = 200_000
# Number of binned examples that fit in the memory of one example cached by Spark ML.
_BINNED_PER_CACHED = 16


@dataclass(frozen=True)
class Classifier(ABC):
    """Base class for fitted models that select their feature columns by name.

    Spark ML samples within partitions, so the partition count affects the fit and is saved with the
    model. The same examples, seed and ``partitions`` produce the same model on any cluster.
    """

    kind: ClassVar[str]
    model_type: ClassVar[type[Model]]
    classes: ClassVar[tuple] = (False, True)
    # Training runs many short stages, so the overhead of tiny tasks outweighs their parallelism.
    fewest_rows_per_task: ClassVar[int] = 15_000
    most_rows_per_task: ClassVar[int] = 250_000

    model: Model | Forest
    features: tuple[str, ...]
    partitions: int

    @classmethod
    @abstractmethod
    def fit(cls, train: Examples, partitions: int | None = None, **params) -> Self:
        """Fit on ``train``. ``params`` override the Spark ML estimator's parameters.

        If ``partitions`` is omitted, it is derived from the row count alone.
        """

    @abstractmethod
    def score(self, rows: DataFrame) -> DataFrame:
        """Add prediction columns to a batch or streaming DataFrame with no null features."""

    def description(self) -> dict:
        """Return the metadata needed to use the fitted model."""
        return {
            "fitur_cols": list(self.features),
            "classes": list(self.classes),
            "partitions": self.partitions,
        }

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model and its metadata to a new folder."""
        self.model.save(f"{folder}/model")
        files.write_text(
            spark, f"{folder}/description.json", json.dumps(self.description())
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by :meth:`save`."""
        metadata = json.loads(files.read_text(spark, f"{folder}/description.json"))
        features = metadata.pop("fitur_cols")
        classes = metadata.pop("classes")
        if tuple(classes) != cls.classes:
            raise ValueError(
                f"the model in {folder} was trained on other classes: {classes}"
            )
        model = cls._load_model(spark, f"{folder}/model", len(features))
        return cls(model, tuple(features), **metadata)

    @classmethod
    def vector(cls, features: Sequence[str]) -> Column:
        """Assemble the feature columns into the model's input vector."""
        return array_to_vector(feature_values(features))

    @classmethod
    def partitions_for(cls, rows: int) -> int:
        """Return the number of training partitions for the given row count."""
        if rows <= _SMALL_FIT_ROWS:
            return max(
                2,
                min(_SMALL_FIT_PARTITIONS, math.ceil(rows / cls.fewest_rows_per_task)),
            )
        return _PARTITION_STEP * math.ceil(
            rows / (_PARTITION_STEP * cls.most_rows_per_task)
        )

    @classmethod
    def _load_model(
        cls, spark: SparkSession, path: str, feature_count: int
    ) -> Model | Forest:
        return cls.model_type.load(path)

    @classmethod
    def _label(cls, train: Examples) -> Column:
        return (
            F.array_position(F.lit(list(cls.classes)), F.col(train.target)).cast("int")
            - 1
        )

    @classmethod
    def _class_weights(
        cls, counts: Mapping, weight_fn: Callable[[Mapping], Mapping]
    ) -> list[float]:
        weights = weight_fn(counts) if len(counts) > 1 else {}
        return [weights.get(label, 1.0) for label in cls.classes]

    @classmethod
    def _binned_tasks(cls, spark: SparkSession, rows: int, partitions: int) -> int:
        return partitions

    @classmethod
    @contextmanager
    def _binned(
        cls,
        train: Examples,
        weight_fn: Callable[[Mapping], Mapping],
        partitions: int | None,
    ) -> Iterator[tuple[BinnedExamples, int]]:
        """Like :meth:`_training_frame`, but yield binned examples for tree training."""
        spark = train.rows.sparkSession
        counts = train.class_sizes()
        num_rows = sum(counts.values())
        weights = cls._class_weights(counts, weight_fn)
        partitions = partitions or cls.partitions_for(num_rows)
        label = cls._label(train)
        num_tasks = cls._binned_tasks(spark, num_rows, partitions)
        with room_for(spark, num_rows // _BINNED_PER_CACHED):
            yield BinnedExamples.of(
                train, label, weights, partitions, num_tasks
            ), partitions

    @classmethod
    @contextmanager
    def _training_frame(
        cls,
        train: Examples,
        weight_fn: Callable[[Mapping], Mapping],
        partitions: int | None,
    ) -> Iterator[tuple[DataFrame, int]]:
        """Yield checkpointed ``features``, ``label`` and ``weight`` data and its partition count.

        Spark ML samples rows by position, so rows are partitioned and sorted by their IDs alone.
        This makes the fit reproducible and lets partitions be recovered identically after executor
        loss. Blocks until the cluster has capacity for the fit.
        """
        spark = train.rows.sparkSession
        counts = train.class_sizes()
        if not counts:
            raise NoExamples(
                f"there are no complete examples to train the {cls.kind} model on"
            )
        label = cls._label(train)
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(cls.classes)}}
        num_rows = sum(counts.values())
        partitions = partitions or cls.partitions_for(num_rows)
        examples_df = train.rows.select(
            *train.ids,
            cls.vector(train.features).alias("features"),
            label.cast("double").alias("label", metadata=label_metadata),
            F.lit(cls._class_weights(counts, weight_fn))[label].alias("weight"),
        )
        sorted_df = examples_df.repartition(
            partitions, *train.ids
        ).sortWithinPartitions(*train.ids)
        train_df = sorted_df.drop(*train.ids)
        with room_for(spark, num_rows):
            yield checkpoint_to_shared_folder(train_df), partitions


class RiskForest(Classifier):
    """Random forest that classifies monthly records into the four risk levels."""

    kind = "forest"
    classes = RISK_LEVELS
    fewest_rows_per_task = 2_500
    # Each task sends a histogram for each of the many nodes, so fewer, larger tasks are cheaper.
    most_rows_per_task = 500_000
    PARAMS = {
        "numTrees": 200,
        "maxDepth": 15,
        "minInstancesPerNode": 2,
        "cacheNodeIds": True,
        "seed": SEED,
    }

    @classmethod
    def fit(cls, train: Examples, partitions: int | None = None, **params) -> Self:
        estimator = RandomForestClassifier(weightCol="weight", **(cls.PARAMS | params))
        if _should_use_binning(train, params):
            with cls._binned(train, balanced_weights, partitions) as (
                binned,
                partitions,
            ):
                nodes_df = fit_random_forest(binned, estimator)
        else:
            with cls._training_frame(train, balanced_weights, partitions) as (
                train_df,
                partitions,
            ):
                nodes_df = _fit_trees_in_batches(estimator, train_df, partitions)
        model = Forest.of(nodes_df, len(train.features), len(cls.classes))
        return cls(model, train.features, partitions)

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the predicted level as ``prediksi_risiko``, and ``prob_<level>`` for each level.

        Each Python worker holds its own copy of the forest, so a forest that exceeds the node
        limit raises ``ValueError``.
        """
        limit = int(
            rows.sparkSession.conf.get(FOREST_NODES_SETTING, str(_DEFAULT_FOREST_NODES))
        )
        if (num_nodes := self.model.totalNumNodes) > limit:
            raise ValueError(
                f"the forest has {num_nodes} nodes; train it with a larger minInstancesPerNode, "
                f"or give each core more memory and raise {FOREST_NODES_SETTING}"
            )
        argmax_pos = F.array_position("probability", F.array_max("probability")).cast(
            "int"
        )
        output_cols = {
            "prediksi_risiko": F.element_at(F.lit(list(self.classes)), argmax_pos)
        }
        for index, level in enumerate(self.classes):
            output_cols[f"prob_{level}"] = F.col("probability")[index]
        probabilities = self.model.probabilities(feature_values(self.features))
        scored_df = rows.withColumn("probability", probabilities)
        return scored_df.withColumns(output_cols).drop("probability")

    @classmethod
    def _load_model(cls, spark: SparkSession, path: str, feature_count: int) -> Forest:
        return Forest.of(read_tree_nodes(spark, path), feature_count, len(cls.classes))

    @classmethod
    def _binned_tasks(cls, spark: SparkSession, rows: int, partitions: int) -> int:
        """Return a task count that fills whole waves, as each tree level waits for its last task.

        Each task sends its own histograms, so concurrent fits use fewer tasks each. The task count
        does not affect the model.
        """
        num_cores = min(partitions, cores_per_fit(spark))
        return num_cores * math.ceil(rows / (num_cores * cls.most_rows_per_task))


class AnomalyBooster(Classifier):
    """Gradient-boosted tree classifier that detects flood conditions."""

    kind = "booster"
    model_type = GBTClassificationModel
    PARAMS = {
        "maxIter": 300,
        "maxDepth": 6,
        "stepSize": 0.05,
        "subsamplingRate": 0.8,
        "featureSubsetStrategy": "0.8",
        "minInstancesPerNode": 5,
        "checkpointInterval": 5,
        "seed": SEED,
    }

    @classmethod
    def fit(cls, train: Examples, partitions: int | None = None, **params) -> Self:
        estimator = GBTClassifier(weightCol="weight", **(cls.PARAMS | params))
        if _should_use_binning(train, params):
            with cls._binned(train, flood_weights, partitions) as (binned, partitions):
                model = fit_boosted_trees(binned, estimator)
        else:
            with cls._training_frame(train, flood_weights, partitions) as (
                train_df,
                partitions,
            ):
                model = estimator.fit(train_df)
        return cls(_set_probability_only(model), train.features, partitions)

    @cached_property
    def arrays(self) -> BoostedTrees:
        """Array representation of the trees, used for scoring on executors."""
        return BoostedTrees.of(SparkSession.active(), self.model)

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the flood probability as ``score`` to batch or streaming rows with no null features."""
        return rows.withColumn(
            "score", self.arrays.probability(feature_values(self.features))
        )

    @classmethod
    def _binned_tasks(cls, spark: SparkSession, rows: int, partitions: int) -> int:
        """Return the task count for a single wave of large tasks, since the jobs are short.

        The task count does not affect the model.
        """
        num_cores = spark.sparkContext.defaultParallelism
        return min(partitions, num_cores, math.ceil(rows / cls.most_rows_per_task))


@dataclass(frozen=True)
class SequenceRegression(Classifier):
    """Quadratic logistic regression that forecasts a flood in the record after a ``history``.

    A history of ``window`` steps is summarised by each feature's median, which characterises the
    location and is robust to outliers, and by the latest values of the fast-changing features.
    Interaction terms let wet months have a larger effect on flat terrain than on steep slopes.
    """

    kind = "sequence"
    model_type = PipelineModel
    # Each example takes about 1 KB after polynomial expansion.
    most_rows_per_task = 100_000
    PENALTIES = (0.005, 0.05)
    QUICK_FEATURES = ("avg_rainfall", "soil_moisture", "musim_encoded")

    window: int

    @classmethod
    def fit(
        cls,
        train: Examples,
        partitions: int | None = None,
        validation: Examples | None = None,
        **params,
    ) -> Self:
        """Fit one model per L2 penalty and return the one with the best ``validation`` ROC AUC.

        Without a validation set, only the first penalty is used.
        """
        (window,) = train.rows.select(F.size("history")).first()
        scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True)
        poly_expansion = PolynomialExpansion(
            inputCol="scaled", outputCol="terms", degree=2
        )

        def fit_with_penalty(penalty: float) -> Self:
            estimator = LogisticRegression(
                featuresCol="terms", weightCol="weight", tol=1e-4
            )
            estimator.setParams(**({"regParam": penalty} | params))
            stages = [
                *preprocessor.stages,
                estimator.fit(preprocessor.transform(train_df)),
            ]
            return cls(PipelineModel(stages), train.features, partitions, window)

        def fit_and_evaluate(penalty: float) -> tuple[float, Self]:
            candidate = fit_with_penalty(penalty)
            scored_df = materialize(
                candidate.score(validation.rows).select(train.target, "score")
            )
            return compute_ranking_metrics(scored_df).first().roc_auc or 0.0, candidate

        with cls._training_frame(train, flood_weights, partitions) as (
            train_df,
            partitions,
        ):
            preprocessor = Pipeline(stages=[scaler, poly_expansion]).fit(train_df)
            if validation is None:
                return fit_with_penalty(cls.PENALTIES[0])
            results = map_concurrently(
                train_df.sparkSession, fit_and_evaluate, cls.PENALTIES
            )
        return max(results, key=lambda result: result[0])[1]

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``score``, computed directly from the regression coefficients.

        A newly fitted model references the SparkSession through its training summary, so Spark
        cannot always serialise it for tasks.
        """
        *feature_stages, lr_model = self.model.stages
        vectors_df = rows.withColumn("features", self.vector(self.features))
        weights = F.lit(lr_model.coefficients.toArray())
        products = F.zip_with(
            vector_to_array("terms"), weights, lambda term, weight: term * weight
        )
        log_odds = F.aggregate(
            products, F.lit(lr_model.intercept), lambda acc, x: acc + x
        )
        score = (1 / (1 + F.exp(-log_odds))).alias("score")
        return (
            PipelineModel(feature_stages)
            .transform(vectors_df)
            .select(*rows.columns, score)
        )

    @classmethod
    def vector(cls, features: Sequence[str]) -> Column:
        """Summarise ``history`` as a vector, asinh-scaled as rainfall and slope are highly skewed."""

        def compute_median(index: int) -> Column:
            sorted_values = F.sort_array(
                F.transform("history", lambda step: step[index])
            )
            return sorted_values[F.shiftright(F.size("history"), 1)]

        last_step = F.element_at("history", -1)
        latest_values = [last_step[features.index(name)] for name in cls.QUICK_FEATURES]
        summary = [*map(compute_median, range(len(features))), *latest_values]
        return array_to_vector(F.array(*map(F.asinh, summary)))

    def description(self) -> dict:
        return {**super().description(), "window": self.window}


def feature_values(features: Sequence[str]) -> Column:
    """Combine the ``features`` columns into an array of doubles."""
    return F.array(*features).cast("array<double>")


def _should_use_binning(train: Examples, params: Mapping) -> bool:
    """Return whether binned training supports ``params`` and has enough rows to be worthwhile."""
    is_supported = params.keys() <= BINNED_PARAMS and params.get("maxDepth") != 0
    return is_supported and train.rows.count() >= _FEWEST_BINNED_ROWS


def _fit_trees_in_batches(
    estimator: RandomForestClassifier, df: DataFrame, partitions: int
) -> DataFrame:
    """Fit the forest in batches of trees, each on the full dataset, and return all tree nodes.

    Trees are independent, so the algorithm is unchanged, but the driver holds at most one batch.
    Spark ML adds the partition index to the seed, so batch seeds are spaced ``partitions`` apart.
    """
    num_trees, batch_dfs = estimator.getNumTrees(), []
    batch_size = max(_FEWEST_TREES_AT_ONCE, _ROWS_TIMES_TREES // df.count())
    for i, tree_ids in enumerate(
        np.array_split(range(num_trees), math.ceil(num_trees / batch_size))
    ):
        seed = estimator.getSeed() + i * partitions
        nodes_df = _fit_and_save_trees(
            estimator.copy().setNumTrees(len(tree_ids)).setSeed(seed), df
        )
        batch_dfs.append(
            nodes_df.withColumn("treeID", F.col("treeID") + int(tree_ids[0]))
        )
    return union_all(batch_dfs)


def _fit_and_save_trees(estimator: RandomForestClassifier, df: DataFrame) -> DataFrame:
    """Fit trees, save them to shared storage to free driver memory, and return their nodes."""
    path = f"{temporary_folder(df.sparkSession)}/trees"
    estimator.fit(df).save(path)
    return read_tree_nodes(df.sparkSession, path)


def _set_probability_only(model: Model) -> Model:
    return model.setRawPredictionCol("").setPredictionCol("")
