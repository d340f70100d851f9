"""Helpers for building small DataFrames and comparing results."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType
from freshet.sources.schemas import SCHEMAS


def create_arrow_table(rows: Iterable[Mapping | Sequence], schema: str) -> pa.Table:
    """Create an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame. ``schema`` is a DDL string or the name of an input table."""
    ddl = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(create_arrow_table(rows, ddl), StructType.fromDDL(ddl))


def evaluate_column_function(
    spark: SparkSession, function: Callable, values: Iterable, data_type: str
) -> list:
    """Apply a column function to ``values`` and return the results in input order."""
    df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in collect_tuples(df.select(function(df["value"])))]


def write_tables(data_dir: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as plain tuples, preserving their order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match, ignoring order and floating-point rounding error."""
    actual_rows = sorted(
        collect_tuples(actual) if isinstance(actual, DataFrame) else actual,
        key=_sort_key,
    )
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that a result has the same column names, types and rows as a DuckDB query."""
    expected = run_sql(sql, data_dir)
    assert _get_schema_string(actual) == _get_schema_string(
        expected
    ), f"{_get_schema_string(actual)} instead of {_get_schema_string(expected)}"
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))


def pairwise_auc(labelled_scores: Iterable[tuple]) -> float:
    """Compute ROC AUC from (label, score) rows by comparing every positive-negative pair."""
    rows = list(labelled_scores)
    positives = [score for label, score in rows if label]
    negatives = [score for label, score in rows if not label]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with each stage's shuffle write record count."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    counts = []
    job_group = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        try:
            counts.append(
                context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
            )
        except Py4JJavaError:
            # In long sessions the status store evicts skipped stages first; they shuffle nothing.
            if tracker.getStageInfo(stage_id) is not None:
                raise


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _get_schema_string(table: pa.Table) -> str:
    return from_arrow_schema(table.schema, prefer_timestamp_ntz=True).simpleString()


def _sort_key(row: tuple) -> list:
    return [
        repr(round(value, 6) + 0.0 if isinstance(value, float) else value)
        for value in row
    ]


def _is_close(value: object, other: object) -> bool:
    if isinstance(value, list | tuple) and isinstance(other, list | tuple):
        return len(value) == len(other) and all(map(_is_close, value, other))
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-12)
    return value == other
