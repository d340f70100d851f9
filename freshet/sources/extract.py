"""Extract the rows and columns that downstream stages need from the three main sources."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from freshet.functions.columns import explode_rows, alias_columns
from freshet.functions.text import mentions_flood
from freshet.operators.combine import constant_rows, union_all
from freshet.sources import files
from freshet.sources.csv_files import read_csv_by_header, with_line_numbers
from freshet.sources.islands import INDONESIAN_ISLANDS
from freshet.sources.schemas import SCHEMAS
from freshet.sources.sheets import sheet_reports
from freshet.sources.spreadsheet_files import READERS
from freshet.sources.tables import read_table


@dataclass(frozen=True)
class Source:
    """An input table definition, with the columns to drop and rename.

    ``entry_order`` is the column that records insertion order. It is optional in CSV files.
    """

    table: str
    entry_order: str | None = None
    unused: tuple[str, ...] = ()
    renamed: Mapping[str, str] = field(default_factory=dict)


INCIDENTS = Source("incident_reports", "report_no", unused=("penyebab", "kronologi"))
ENVIRONMENT = Source(
    "environment_monthly",
    "record_no",
    unused=("map_image", "name_3_clean"),
    renamed={
        "name_2": "kabupaten",
        "name_3": "kecamatan",
        "lat": "latitude",
        "lon": "longitude",
    },
)
WEATHER = Source("weather_readings", "received_at", unused=("kategori_wilayah",))
ISLANDS = Source("province_islands")
MAIN_SOURCES = {"incidents": INCIDENTS, "environment": ENVIRONMENT, "weather": WEATHER}

# Alternative headers used in CSV exports, mapped to their schema column names.
_HEADER_ALIASES = {"long": "lon", "year": "tahun", "month": "bulan"}


class MissingSourcesError(FileNotFoundError):
    """Raised when one or more source files are missing."""


def select_source_columns(df: DataFrame, source: Source) -> DataFrame:
    """Drop a source's unused columns, if present, and apply its column renames."""
    return df.drop(*source.unused).withColumnsRenamed(dict(source.renamed))


@dataclass(frozen=True)
class SourceFolder:
    """A directory with one file or subdirectory per source: ``<table>.<file_format>``.

    If ``sheet_format`` is set ('xlsx', 'csv' or 'json'), incident reports are read from the
    spreadsheet exports in ``incident_sheets.<sheet_format>`` instead.
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"
    sheet_format: str | None = None

    def path(self, source: Source) -> str:
        """Return the expected path of a source."""
        if self._is_in_sheets(source):
            return f"{self.folder}/incident_sheets.{self.sheet_format}"
        return f"{self.folder}/{source.table}.{self.file_format}"

    def require(self) -> None:
        """Check that the three main sources exist, raising one error listing all missing paths."""
        paths = map(self.path, MAIN_SOURCES.values())
        missing = [path for path in paths if not files.exists(self.spark, path)]
        if missing:
            raise MissingSourcesError(f"missing source files: {', '.join(missing)}")

    def read(self, source: Source) -> DataFrame:
        """Read all raw rows of a source, keeping only the required columns."""
        if self._is_in_sheets(source):
            return sheet_reports(
                READERS[self.sheet_format](self.spark, self.path(source))
            )
        if self.file_format == "csv":
            return select_source_columns(self._read_csv(source), source)
        return select_source_columns(
            read_table(self.spark, self.folder, source.table), source
        )

    def islands(self) -> DataFrame:
        """Read the province-to-island lookup table, falling back to the built-in Indonesian one."""
        if files.exists(self.spark, self.path(ISLANDS)):
            return self.read(ISLANDS)
        return constant_rows(
            self.spark, INDONESIAN_ISLANDS.items(), SCHEMAS[ISLANDS.table]
        )

    def _is_in_sheets(self, source: Source) -> bool:
        return source is INCIDENTS and self.sheet_format is not None

    def _read_csv(self, source: Source) -> DataFrame:
        schema = StructType.fromDDL(SCHEMAS[source.table])
        df = read_csv_by_header(self.spark, self.path(source), schema, _HEADER_ALIASES)
        present_or_optional = (*df.columns, *source.unused, source.entry_order)
        missing_cols = [
            name for name in schema.names if name not in present_or_optional
        ]
        if missing_cols:
            raise ValueError(
                f"{self.path(source)} lacks the columns {', '.join(missing_cols)}"
            )
        if source in (INCIDENTS, ENVIRONMENT) and source.entry_order not in df.columns:
            return with_line_numbers(df, source.entry_order)
        return df


def extraction_report(sources: SourceFolder) -> DataFrame:
    """Count rows read, rows kept and populated values in kept rows, per source and required column.

    Incident reports are filtered to floods; the other sources are not filtered.
    """
    sources.require()
    return union_all(
        _profile_source(name, sources.read(source), _source_filter(source))
        for name, source in MAIN_SOURCES.items()
    )


def _source_filter(source: Source) -> Column:
    return mentions_flood(F.col("kejadian")) if source is INCIDENTS else F.lit(True)


def _profile_source(source_name: str, df: DataFrame, predicate: Column) -> DataFrame:
    populated_counts = {
        name: F.count_if(predicate & _is_populated(F.col(name), dtype))
        for name, dtype in df.dtypes
    }
    counts = df.agg(
        *alias_columns(
            {
                "rows_read": F.count("*"),
                "rows_kept": F.count_if(predicate),
                **populated_counts,
            }
        )
    )
    return counts.select(
        F.lit(source_name).alias("source_name"),
        "rows_read",
        "rows_kept",
        explode_rows(
            {"column_name": name, "filled": F.col(name)} for name in populated_counts
        ),
    ).select("source_name", "column_name", "rows_read", "rows_kept", "filled")


def _is_populated(value: Column, data_type: str) -> Column:
    if data_type == "string":
        return value != ""
    if data_type == "double":
        return value.isNotNull() & ~F.isnan(value)
    return value.isNotNull()
