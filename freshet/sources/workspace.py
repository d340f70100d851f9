"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import logging
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from freshet.sources import files

log = logging.getLogger(__name__)

SHARED_FOLDER_VARIABLE = "FRESHET_SHARED_DIR"


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be accessible to all executors.

    If none is configured, set it to ``$FRESHET_SHARED_DIR`` or else a folder in the SQL warehouse.
    """
    sc = spark.sparkContext
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
        or os.environ.get(SHARED_FOLDER_VARIABLE)
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/freshet-work"
    )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique output path for a job run that has no configured output folder."""
    path = f"{shared_folder(spark)}/freshet/{job_name}-{uuid.uuid4().hex}"
    log.info("%s writes to %s", job_name, path)
    return path


def temporary_folder(spark: SparkSession) -> str:
    """Create a temporary folder in shared storage that lasts until the application exits."""
    return files.make_temporary_folder(spark, f"{shared_folder(spark)}/freshet")


def checkpoint_to_shared_folder(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, preserving its partitioning and sort order."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back.

    This truncates the lineage and survives executor loss. Parquet also enables column pruning for
    downstream reads and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = f"{temporary_folder(spark)}/rows"
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
