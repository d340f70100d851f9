"""Timestamped dataset snapshots used as inputs to downstream stages."""

import re
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from freshet.sources.store import OutputNotFoundError, Table


def new_snapshot_timestamp() -> str:
    """Return the current UTC time as ``yyyyMMdd_HHmm``, a format that sorts chronologically."""
    return datetime.now(UTC).strftime("%Y%m%d_%H%M")


class Snapshots:
    """Dataset snapshots stored under ``<root>/<dataset>/<timestamp>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def publish(self, dataset: str, df: DataFrame, timestamp: str) -> DataFrame:
        """Write a snapshot and read it back. Snapshots with other timestamps are unaffected."""
        if not re.fullmatch(r"\d{8}_\d{4}", timestamp):
            raise ValueError(f"a stamp is written yyyyMMdd_HHmm, got {timestamp!r}")
        table = self._table(dataset)
        table.write(df, timestamp)
        return table.read([timestamp])

    def stamps(self, dataset: str) -> list[str]:
        """List the timestamps of a dataset's completed snapshots, oldest first."""
        return self._table(dataset).parts()

    def newest_stamp(self, dataset: str) -> str:
        """Return the latest snapshot timestamp, regardless of write order, without reading data."""
        timestamps = self.stamps(dataset)
        if not timestamps:
            raise OutputNotFoundError(
                f"no snapshot of '{dataset}' in {self.root}; run the etl stage first"
            )
        return timestamps[-1]

    def read(self, dataset: str, timestamp: str | None = None) -> DataFrame:
        """Read a dataset snapshot, defaulting to the latest."""
        if timestamp is not None and timestamp not in self.stamps(dataset):
            raise OutputNotFoundError(
                f"no snapshot {timestamp} of '{dataset}' in {self.root}"
            )
        return self._table(dataset).read([timestamp or self.newest_stamp(dataset)])

    def _table(self, dataset: str) -> Table:
        return Table(self.spark, f"{self.root}/{dataset}")
