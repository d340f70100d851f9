"""Warehouse storage and write operations. All writes are safe to retry."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.operators.combine import null_safe_anti_join, union_all
from freshet.sources import files
from freshet.sources.store import OutputNotFoundError, Table
from freshet.warehouse.schema import TABLES, TableSpec

log = logging.getLogger(__name__)


class Warehouse:
    """Tables under one root directory. Assumes a single writer and keeps all state in storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def create(self, spec: TableSpec) -> None:
        """Create a table, or validate that its schema matches ``spec`` if it already exists."""
        path = f"{self.root}/{spec.name}/_columns.ddl"
        if not files.exists(self.spark, path):
            files.write_text(self.spark, path, spec.ddl)
        elif files.read_text(self.spark, path) != spec.ddl:
            raise ValueError(f"{spec.name} is stored with other columns; see {path}")

    def table(self, spec: TableSpec) -> Table:
        """Return the storage handle for a table."""
        partition = F.expr(spec.partition) if spec.partition else None
        return Table(
            self.spark, f"{self.root}/{spec.name}", spec.ddl, partition, spec.order
        )

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table's current rows. The result is empty if it has not been written."""
        return self.table(spec).read()

    def snapshot_stamp(self, spec: TableSpec, timestamp: str | None = None) -> str:
        """Validate and return a snapshot timestamp, defaulting to the table's latest."""
        timestamps = self.table(spec).parts()
        if not timestamps or timestamp not in (None, *timestamps):
            requested = f"snapshot {timestamp}" if timestamp else "any snapshot"
            raise OutputNotFoundError(
                f"{spec.name} in {self.root} has no rows of {requested}"
            )
        return timestamp or timestamps[-1]

    def read_snapshot(self, spec: TableSpec, timestamp: str | None = None) -> DataFrame:
        """Read a snapshot. Defaults to the latest, or an empty DataFrame if there are none."""
        table = self.table(spec)
        return table.read(
            [self.snapshot_stamp(spec, timestamp)] if timestamp else table.parts()[-1:]
        )

    def insert(self, spec: TableSpec, df: DataFrame) -> int:
        """Append ``df`` with new surrogate keys and return the inserted count."""
        return self.append(spec, self._ready_to_store(spec, df))

    def append(self, spec: TableSpec, df: DataFrame) -> int:
        """Append ``df`` unchanged and return the inserted count."""
        inserted = self.table(spec).append(df, greatest_key=F.max(spec.key))
        log.info("%s: %d rows inserted", spec.name, inserted)
        return inserted

    def insert_absent(self, spec: TableSpec, df: DataFrame) -> int:
        """Insert rows whose natural key is not in the table. ``df`` must be unique on that key."""
        if self.table(spec).parts():
            df = null_safe_anti_join(df, self.read(spec), spec.natural_key)
        return self.insert(spec, df)

    def has_snapshot(self, spec: TableSpec, timestamp: str) -> bool:
        """Return whether the table contains the given snapshot."""
        return timestamp in self.table(spec).parts()

    def append_snapshot(self, spec: TableSpec, df: DataFrame, timestamp: str) -> int:
        """Write ``df`` as a snapshot, preserving other snapshots, and return its row count."""
        snapshot_df = self._ready_to_store(
            spec, df.withColumn("snapshot", F.lit(timestamp))
        )
        written = self.table(spec).write(
            snapshot_df, timestamp, greatest_key=F.max(spec.key)
        )
        log.info("%s: %d rows stored for snapshot %s", spec.name, written, timestamp)
        return written

    def row_counts(self, specs: Iterable[TableSpec] = TABLES) -> DataFrame:
        """Count rows and distinct keys per table. ``is_absent`` flags a missing table."""
        return union_all(self._row_count(spec) for spec in specs)

    def _row_count(self, spec: TableSpec) -> DataFrame:
        is_absent = not files.exists(self.spark, f"{self.root}/{spec.name}")
        if is_absent:
            log.warning("%s is absent from the warehouse in %s", spec.name, self.root)
        return self.read(spec).agg(
            F.lit(spec.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(spec.key).alias("distinct_ids"),
            F.lit(is_absent).alias("is_absent"),
        )

    def _ready_to_store(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Conform ``df`` and, if it has no key column, assign surrogate keys above the current max.

        The keys have gaps but need no shuffle and, unlike hashes, cannot collide. They are
        generated in the write tasks and only used after being read back, so retries are safe.
        """
        self.create(spec)
        if spec.key not in df.columns:
            next_key = (
                max(filter(None, self.table(spec).figures("greatest_key")), default=0)
                + 1
            )
            df = df.withColumn(spec.key, F.monotonically_increasing_id() + next_key)
        return spec.conform(df)
