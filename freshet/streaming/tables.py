"""Partitioned tables where each micro-batch reads and writes only the affected partitions."""

import posixpath
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.operators.combine import lookup_join, union_all
from freshet.operators.picking import last_per_key
from freshet.operators.sieve import Sieve
from freshet.sources.store import (
    Revisions,
    Table,
    partition_number,
    read_published_metadata,
    read_folders,
    write_partitions,
)

COMPACTION_THRESHOLD = 32
KEY_BUCKETS = 8


def month_partition(date_col: str) -> Column:
    """Return a monthly partition number (yyyyMM) for a date column."""
    return F.year(date_col) * 100 + F.month(date_col)


def hash_partition(*key: str) -> Column:
    """Hash keys into a fixed number of partitions, for tables with stable key cardinality."""
    return F.pmod(F.xxhash64(*key), F.lit(KEY_BUCKETS))


class BatchLog:
    """An append log of rows tagged with their ``batch_id`` and stored in numbered partitions.

    Each batch is published with a manifest of the log's live folders. The next batch starts from
    that manifest, so it avoids listing the history, and a replayed batch replaces its earlier
    attempt. A partition spanning more than ``compact_after`` folders is compacted into one,
    applying the ``compacted`` transform to its rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Column,
        compacted: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        self._spark = spark
        self._path = path
        self._schema = f"{schema}, batch_id bigint"
        self._partition = F.coalesce(partition.cast("bigint"), F.lit(0))
        self._compacted = compacted
        self._compact_after = compact_after

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch and return its rows read back from storage."""
        batch_df = rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        metadata = {"live": self._live(batch_id - 1)}
        with self._revisions(batch_id).publish(notes=metadata) as folder:
            new_folders = self._write(batch_df, f"{folder}/added")
            metadata["live"] = self._compact(
                metadata["live"] + new_folders, f"{folder}/compacted"
            )
        return self._read(new_folders)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been published."""
        return self._revisions(batch_id).exists()

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return self._read(self._live(None))

    def partitions_of(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Read the partitions that ``rows`` map to, as of ``batch_id``."""
        partitions = {
            number for (number,) in rows.select(self._partition).distinct().collect()
        }
        return self._read(
            [p for p in self._live(batch_id) if partition_number(p) in partitions]
        )

    def groups_of(
        self, rows: DataFrame, group_cols: Sequence[str], batch_id: int
    ) -> DataFrame:
        """Read the groups present in ``rows`` as of ``batch_id``, using null-safe equality.

        A group must not span multiple partitions.
        """
        keys_df = rows.select(*group_cols).distinct()
        stored_df = self.partitions_of(rows, batch_id)
        return lookup_join(
            stored_df, keys_df, group_cols, "left_semi", nulls_equal=True
        )

    def _live(self, batch_id: int | None) -> list[str]:
        """Return the live folders as of ``batch_id``, or as of the latest batch if it is None."""
        if batch_id is None or not self.has_batch(batch_id):
            stored_ids = map(int, Table(self._spark, self._path).parts())
            earlier_ids = [i for i in stored_ids if batch_id is None or i < batch_id]
            if not earlier_ids:
                return []
            batch_id = max(earlier_ids)
        return read_published_metadata(
            self._spark, self._revisions(batch_id).current()
        )["live"]

    def _compact(self, live: list[str], folder: str) -> list[str]:
        folder_counts = Counter(map(partition_number, live))
        to_compact = {
            p for p in live if folder_counts[partition_number(p)] > self._compact_after
        }
        if not to_compact:
            return live
        compacted_folders = self._write(
            self._compacted(self._read(sorted(to_compact))), folder
        )
        return [p for p in live if p not in to_compact] + compacted_folders

    def _write(self, rows: DataFrame, folder: str) -> list[str]:
        rebalanced_df = rows.withColumn("_number", self._partition).hint(
            "rebalance", "_number"
        )
        names = write_partitions(rebalanced_df.drop("_number"), self._partition, folder)
        return [posixpath.relpath(f"{folder}/{name}", self._path) for name in names]

    def _read(self, folders: list[str]) -> DataFrame:
        return read_folders(
            self._spark, [f"{self._path}/{p}" for p in folders], self._schema
        )

    def _revisions(self, batch_id: int) -> Revisions:
        return Revisions(self._spark, f"{self._path}/{format_batch_name(batch_id)}")


class UpsertTable:
    """A merge-on-read table: each batch logs its upserts, and reads return the latest row per key.

    The ``partition`` expression must be determined by the ``key``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition: Column,
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        self._key = list(key)
        self._log = BatchLog(
            spark, path, schema, partition, self._newest, compact_after
        )

    def upsert(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Upsert ``rows`` (one per key) and return them read back from storage."""
        return self._log.append(rows, batch_id)

    def read(self) -> DataFrame:
        """Read the latest row per key. For rows never updated, only the key hash is shuffled."""
        history_df = self._log.read()
        key_hash = F.xxhash64(*self._key)
        duplicate_keys_df = (
            history_df.groupBy(key_hash.alias("key")).count().where("count > 1")
        )
        updated_df, unchanged_df = Sieve(duplicate_keys_df, F.col("key")).split(
            history_df, key_hash
        )
        return union_all([self._current(updated_df), unchanged_df.drop("batch_id")])

    def groups_of(
        self, rows: DataFrame, group_cols: Sequence[str], batch_id: int
    ) -> DataFrame:
        """Return the latest rows of :meth:`BatchLog.groups_of`. A key must never change group."""
        return self._current(self._log.groups_of(rows, group_cols, batch_id))

    def _current(self, history_df: DataFrame) -> DataFrame:
        return self._newest(history_df).drop("batch_id")

    def _newest(self, history_df: DataFrame) -> DataFrame:
        return last_per_key(history_df, self._key, ["batch_id"])


def format_batch_name(batch_id: int) -> str:
    """Return a batch's table part name, zero-padded so that names sort in batch order."""
    return f"{batch_id:012d}"
