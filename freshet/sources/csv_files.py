"""Lossless CSV I/O that preserves quotes, commas, newlines, whitespace, nulls and empty strings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from freshet.operators.ordered import OrderedGroups
from freshet.sources.workspace import materialize

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# An empty field is always null. A sentinel nullValue preserves a quoted "" as an empty string.
_READ_OPTIONS = {"multiLine": True, "nullValue": "\uffff", "enforceSchema": False}
_WRITE_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
ROWS_PER_FILE = 250_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files with headers to a new directory.

    Multiline CSV is not splittable, so large partitions are written as multiple files.
    """
    df.write.options(**_DIALECT, **_WRITE_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(
        path
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files, failing if a header does not match ``schema``.

    Values may span lines, so each file is read by one task. Split large inputs into many files.
    """
    return spark.read.options(**_DIALECT, **_READ_OPTIONS).schema(schema).csv(path)


def read_csv_by_header(
    spark: SparkSession, path: str, schema: StructType, aliases: Mapping[str, str]
) -> DataFrame:
    """Read the ``schema`` columns present in the files, regardless of column order.

    Headers are matched case-insensitively or through ``aliases``. Undeclared columns are dropped.
    """
    headers = spark.read.options(**_DIALECT, **_READ_OPTIONS).csv(path).columns
    names = [aliases.get(header.lower(), header.lower()) for header in headers]
    int_cols = [field.name for field in schema if field.dataType == IntegerType()]
    types = {
        field.name: field.dataType for field in schema if field.name not in int_cols
    }
    fields = [
        StructField(header, types.get(name, StringType()))
        for header, name in zip(headers, names)
    ]
    df = read_csv(spark, path, StructType(fields)).toDF(*names)
    typed = df.withColumns(
        {name: _parse_integer(F.col(name)) for name in int_cols if name in names}
    )
    return typed.select(*[name for name in schema.names if name in names])


def with_line_numbers(scan: DataFrame, col_name: str) -> DataFrame:
    """Prepend a row number column to a CSV scan, ordered by file name and line."""
    # Each file is read sequentially by a single task, so its rows get consecutive IDs.
    metadata_cols = {
        "_file": F.input_file_name(),
        "_position": F.monotonically_increasing_id(),
    }
    df = materialize(scan.withColumns(metadata_cols))
    stats = df.groupBy("_file").agg(
        F.count("*").alias("_size"), F.max("_position").alias("_last")
    )
    offsets = OrderedGroups(stats, [], ["_file"]).running_totals(
        stats, {"_end": F.col("_size")}
    )
    row_number = F.col("_end") - (F.col("_last") - F.col("_position"))
    return df.join(materialize(offsets), "_file").select(
        row_number.alias(col_name), *scan.columns
    )


def _parse_integer(text: Column) -> Column:
    """Parse integers that may be exported as 1.0 (columns with nulls) or True (0/1 labels)."""
    return F.coalesce(
        text.try_cast("double").try_cast("int"), text.try_cast("boolean").cast("int")
    )
