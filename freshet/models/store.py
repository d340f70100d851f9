"""Persist trained models to shared storage with their metrics files and evaluation reports."""

import json
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from typing import ClassVar, Protocol, Self, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.operators.combine import constant_rows, union_all
from freshet.session import run_concurrently
from freshet.sources import files
from freshet.sources.schemas import SCHEMAS
from freshet.sources.store import Revisions


class StorableModel(Protocol):
    """The model interface required by the store and the training jobs."""

    kind: ClassVar[str]

    def score(self, df: DataFrame) -> DataFrame: ...

    def description(self) -> dict: ...

    def save(self, spark: SparkSession, folder: str) -> None: ...

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self: ...


SomeModel = TypeVar("SomeModel", bound=StorableModel)


class ModelStore:
    """Stores one current model per kind under ``<root>/<kind>`` and retains earlier revisions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @property
    def companions(self) -> Self:
        """The store for secondary models, trained on a different source from the primary model."""
        return type(self)(self.spark, f"{self.root}/companions")

    def publish(
        self,
        model: StorableModel,
        metrics: Mapping[str, float | None],
        reports: Mapping[str, DataFrame],
    ) -> None:
        """Write ``model`` and all its artifacts, then make it the current revision of its kind."""
        with self._revisions(model.kind).publish() as folder:
            save_model = partial(model.save, self.spark, folder)
            run_concurrently(
                self.spark, save_model, *_make_report_writers(reports, folder)
            )
            metrics_json = json.dumps(
                {**model.description(), **metrics}, indent=2, allow_nan=False
            )
            files.write_text(self.spark, f"{folder}/metrics.json", metrics_json)

    def add_reports(self, kind: str, reports: Mapping[str, DataFrame]) -> None:
        """Write additional reports for the current model of the given kind."""
        run_concurrently(self.spark, *_make_report_writers(reports, self.folder(kind)))

    def has(self, kind: str) -> bool:
        """Return whether a model of the given kind has been published."""
        return self._revisions(kind).exists()

    def folder(self, kind: str) -> str:
        """Return the directory of the current model of the given kind."""
        return self._revisions(kind).current()

    def load(self, model_type: type[SomeModel]) -> SomeModel:
        """Load the current model of the given type, including its feature list."""
        return model_type.load(self.spark, self.folder(model_type.kind))

    def report(self, kind: str, name: str) -> DataFrame:
        """Read a report published with the current model of the given kind."""
        return self.spark.read.parquet(f"{self.folder(kind)}/{name}")

    def metric_files(self, kinds: Iterable[str]) -> DataFrame:
        """Read the current metrics files as input for :mod:`freshet.evaluation.metric_files`."""
        metric_dfs = [
            self.spark.read.text(
                f"{self.folder(kind)}/metrics.json", wholetext=True
            ).select(
                F.xxhash64("_metadata.file_path").alias("file_id"),
                F.lit(kind).alias("model_kind"),
                F.col("_metadata.file_modification_time")
                .cast("timestamp_ntz")
                .alias("saved_at"),
                F.col("value").alias("meta_json"),
            )
            for kind in kinds
        ]
        return union_all(
            [constant_rows(self.spark, [], SCHEMAS["model_meta_files"]), *metric_dfs]
        )

    def _revisions(self, kind: str) -> Revisions:
        return Revisions(self.spark, f"{self.root}/{kind}")


def _make_report_writers(
    reports: Mapping[str, DataFrame], folder: str
) -> list[Callable[[], None]]:
    return [
        partial(df.write.parquet, f"{folder}/{name}") for name, df in reports.items()
    ]
