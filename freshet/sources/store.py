"""Versioned Parquet tables with atomic commits, safe against job failures and retries.

Data is never overwritten in place. Each write goes to a new folder and becomes visible only once
its commit marker exists, so readers never see partial writes and can keep reading the previous
revision. Superseded revisions remain until the storage retention policy removes them.
"""

import json
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from freshet.functions.columns import alias_columns
from freshet.operators.combine import constant_rows
from freshet.sources import files

_COMMIT_MARKER = "_PUBLISHED"
_PARTITION_COLUMN = "partition_no"

#: Predicate that selects partitions by partition number.
PartitionFilter = Callable[[int], bool]


class OutputNotFoundError(FileNotFoundError):
    """Raised when a required upstream output has not been published."""


class Revisions:
    """A versioned folder that is updated by publishing a new revision inside it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @contextmanager
    def publish(
        self, schema: StructType | None = None, notes: dict | None = None
    ) -> Iterator[str]:
        """Yield a new revision folder and commit it if the block exits without an error.

        The commit marker stores ``schema`` for :func:`read_published_schema` and ``notes``,
        including any changes made inside the block, for :func:`read_published_metadata`.
        """
        published_folders = self._published()
        latest_revision = (
            int(posixpath.basename(published_folders[-1]).partition("-")[0])
            if published_folders
            else 0
        )
        folder = f"{self.path}/{latest_revision + 1:08d}-{uuid.uuid4().hex[:8]}"
        yield folder
        metadata = {**(notes or {}), "schema": schema.jsonValue() if schema else None}
        files.write_text(self.spark, f"{folder}/{_COMMIT_MARKER}", json.dumps(metadata))

    def exists(self) -> bool:
        """Return whether any revision has been published."""
        return bool(self._published())

    def current(self) -> str:
        """Return the folder of the latest published revision."""
        published_folders = self._published()
        if not published_folders:
            raise OutputNotFoundError(f"nothing has been published in {self.path}")
        return published_folders[-1]

    def _published(self) -> list[str]:
        markers = files.glob_paths(self.spark, self.path, f"*/{_COMMIT_MARKER}")
        return [posixpath.dirname(marker) for marker in markers]


def read_published_metadata(spark: SparkSession, folder: str) -> dict:
    """Read the metadata from a revision's commit marker."""
    return json.loads(files.read_text(spark, f"{folder}/{_COMMIT_MARKER}"))


def read_published_schema(spark: SparkSession, folder: str) -> StructType:
    """Read the schema from a revision's commit marker."""
    return StructType.fromJson(read_published_metadata(spark, folder)["schema"])


def write_partitions(
    rows: DataFrame, partition: Column, folder: str, *order: str
) -> list[str]:
    """Write ``rows`` partitioned by the ``partition`` expression, sorting each file by ``order``.

    Returns the partition folder names.
    """
    sorted_df = rows.withColumn(_PARTITION_COLUMN, partition).sortWithinPartitions(
        _PARTITION_COLUMN, *order
    )
    sorted_df.write.partitionBy(_PARTITION_COLUMN).parquet(folder, compression="zstd")
    return list(
        map(
            posixpath.basename,
            files.glob_paths(rows.sparkSession, folder, f"{_PARTITION_COLUMN}=*"),
        )
    )


def partition_number(folder: str) -> int:
    """Parse the partition number from a folder path created by :func:`write_partitions`."""
    return int(folder.rpartition("=")[2])


def read_folders(spark: SparkSession, folders: list[str], schema: str) -> DataFrame:
    """Read the given Parquet folders, or return an empty DataFrame if there are none."""
    if not folders:
        return constant_rows(spark, [], schema)
    return (
        spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*folders)
    )


class Table:
    """A Parquet table made of named parts, each written atomically.

    If ``schema`` (DDL) is given, a table with no parts reads as an empty DataFrame. Otherwise the
    schema comes from the last part read. If ``partition`` (a non-null integer expression) is given,
    each part is partitioned by it, which lets reads and updates prune partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition: Column | None = None,
        order: Iterable[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.partition = partition
        self._schema = schema
        self._order = order

    def parts(self) -> list[str]:
        """Return the sorted names of the published parts."""
        return sorted(self._folders())

    def write(self, rows: DataFrame, part: str, **metrics: Column) -> int:
        """Create or replace ``part`` with ``rows`` and return the row count.

        ``metrics`` are numeric aggregates observed during the write and saved as part metadata.
        """
        observation, metadata = Observation(), {}
        with Revisions(self.spark, f"{self.path}/{part}").publish(
            rows.schema, metadata
        ) as folder:
            observed_df = rows.observe(
                observation, *alias_columns({"rows": F.count("*"), **metrics})
            )
            if self.partition is None:
                observed_df.write.parquet(folder)
            else:
                metadata["partitions"] = self._write_partitions(observed_df, folder)
            metadata["figures"] = observation.get
        return metadata["figures"]["rows"]

    def append(self, rows: DataFrame, **metrics: Column) -> int:
        """Write ``rows`` as the next numbered part and return the row count."""
        return self.write(rows, f"{len(self.parts()):08d}", **metrics)

    def update(
        self,
        part: str,
        wanted: PartitionFilter,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the selected partitions of a part with ``transform``, reusing all other files.

        The transform must not move rows between partitions or invalidate the part's saved metrics.
        """
        revisions = Revisions(self.spark, f"{self.path}/{part}")
        existing_df = self.read([part], wanted)
        metadata = read_published_metadata(self.spark, revisions.current())
        with revisions.publish(existing_df.schema, metadata) as folder:
            unchanged_partitions = [
                name
                for name in metadata["partitions"]
                if not wanted(partition_number(name))
            ]
            updated_df = transform(existing_df).select(*existing_df.columns)
            metadata["partitions"] = unchanged_partitions + self._write_partitions(
                updated_df, folder
            )

    def figures(self, name: str) -> list:
        """Return each part's value for a metric saved by :meth:`write`, reading only metadata."""
        return [
            read_published_metadata(self.spark, folder)["figures"][name]
            for folder in self._folders().values()
        ]

    def read(
        self, parts: Iterable[str] | None = None, wanted: PartitionFilter | None = None
    ) -> DataFrame:
        """Read a snapshot of ``parts`` (all by default) that is unaffected by later writes."""
        part_folders = self._folders()
        folders = [
            part_folders[part]
            for part in sorted(part_folders if parts is None else parts)
        ]
        if not folders and self._schema is None:
            raise OutputNotFoundError(f"nothing has been stored in {self.path}")
        schema = self._schema or read_published_schema(self.spark, folders[-1]).toDDL()
        if self.partition is not None:
            folders = [
                f"{posixpath.dirname(folder)}/{name}"
                for folder in folders
                for name in read_published_metadata(self.spark, folder)["partitions"]
                if wanted is None or wanted(partition_number(name))
            ]
        return read_folders(self.spark, folders, schema)

    def _write_partitions(self, rows: DataFrame, folder: str) -> list[str]:
        partition_names = write_partitions(rows, self.partition, folder, *self._order)
        return [f"{posixpath.basename(folder)}/{name}" for name in partition_names]

    def _folders(self) -> dict[str, str]:
        """Map each part to its current folder. Paths are sorted, so the latest revision is kept."""
        markers = files.glob_paths(self.spark, self.path, f"*/*/{_COMMIT_MARKER}")
        return {marker.split("/")[-3]: posixpath.dirname(marker) for marker in markers}
