"""Parse incident reports from spreadsheet exports with a title row, a header row and data rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshet.functions.columns import alias_columns
from freshet.functions.text import mentions_flood
from freshet.operators.combine import lookup_join
from freshet.operators.ordered import OrderedGroups
from freshet.sources.workspace import materialize

# Maps each report column to its spreadsheet header.
SHEET_HEADERS = {
    "tanggal_kejadian": "Tanggal Kejadian",
    "kejadian": "Kejadian",
    "kabupaten": "Kabupaten",
    "provinsi": "Provinsi",
    "meninggal": "Meninggal",
    "hilang": "Hilang",
    "terluka": "Terluka",
    "rumah_rusak": "Rumah Rusak",
    "rumah_terendam": "Rumah Terendam",
    "fasum_rusak": "Fasum Rusak",
}


def flood_reports_in_sheets(lines: DataFrame) -> DataFrame:
    """Extract flood reports from sheet lines, resolving columns from each sheet's header.

    A sheet without a 'Kejadian' column is assumed to contain only floods. Missing columns,
    missing trailing cells and empty cells all become null.
    """

    def get_cell(name: str) -> Column:
        return F.nullif(F.get("cells", F.col(f"{name}_at")), F.lit(""))

    return (
        lookup_join(lines, _detect_header_layouts(lines), ["sheet_id"], "inner")
        .where(F.col("line_no") > F.col("header_line"))
        .where((F.col("kejadian_at") < 0) | mentions_flood(get_cell("kejadian")))
        .select(
            "sheet_id",
            "line_no",
            *alias_columns({name: get_cell(name) for name in SHEET_HEADERS}),
        )
    )


def sheet_reports(lines: DataFrame) -> DataFrame:
    """Return the sheets' flood reports in the schema expected by the cleaning stage.

    ``report_no`` is assigned in sheet and line order. Reports from a sheet without an incident
    type column are labeled as floods.
    """
    reports = materialize(flood_reports_in_sheets(lines))
    ordered_groups = OrderedGroups(reports, [], ["sheet_id", "line_no"])
    return (
        ordered_groups.running_totals(reports, {"report_no": F.lit(1)})
        .fillna({"kejadian": "Banjir"})
        .select("report_no", *SHEET_HEADERS)
    )


def _detect_header_layouts(lines: DataFrame) -> DataFrame:
    """Return each sheet's header line number and column indexes (-1 for missing columns).

    Spark applies the rank filter in every task before the shuffle, so long sheets don't cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy("sheet_id").orderBy("line_no"))
    indexes = {
        f"{name}_at": (F.array_position("cells", header) - 1).cast("int")
        for name, header in SHEET_HEADERS.items()
    }
    headers = lines.withColumn("from_top", row_number).where(F.col("from_top") == 2)
    return headers.select(
        "sheet_id", F.col("line_no").alias("header_line"), *alias_columns(indexes)
    )
