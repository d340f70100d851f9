"""Readers that parse spreadsheet exports into rows of ``sheet_id``, ``line_no`` and ``cells``.

For formats with one file per sheet, sheet IDs are assigned in file name order.
"""

import io
import zipfile
from collections.abc import Iterator
from datetime import date, timedelta
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.operators.ordered import OrderedGroups
from freshet.sources.schemas import SCHEMAS
from freshet.sources.sheets import SHEET_HEADERS
from freshet.sources.workspace import materialize

_CSV_CELL = r'(?:"(?:[^"]++|"")*+")?+[^,\r\n]*+'
_CSV_LINE = rf"(?=[^\r\n\x{{FEFF}}]){_CSV_CELL}(?:,{_CSV_CELL})*+"
# Excel stores dates as days since this epoch, with the time of day as the fractional part.
_SERIAL_EPOCH = date(1899, 12, 30)


def read_json_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Read JSON Lines sheets with ``line_no`` and ``cells`` fields from ``sheet_id=<n>/`` folders.

    Each record includes its line number, so a large sheet can be read in parallel.
    """
    return spark.read.schema(SCHEMAS["incident_sheets"]).json(folder, mode="FAILFAST")


def read_csv_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Read one sheet per CSV file, allowing variable column counts and skipping blank lines.

    Spark's CSV reader requires a fixed number of columns, so the text is parsed with regexes.
    """

    def unquote(cell: Column) -> Column:
        unescaped = F.replace(
            F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(cell.rlike(r'(?s)\A".*"\z'), unescaped).otherwise(cell)

    lines = F.posexplode(F.regexp_extract_all("value", F.lit(_CSV_LINE), 0))
    cells = F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(f",({_CSV_CELL})"))
    return (
        spark.read.text(path, wholetext=True)
        .select("_metadata.file_path", lines.alias("index", "line"))
        .join(_assign_sheet_ids(spark, path), "file_path")
        .select(
            "sheet_id",
            (F.col("index") + 1).cast("bigint").alias("line_no"),
            F.transform(cells, unquote).alias("cells"),
        )
    )


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Read the first worksheet of each ``.xlsx`` file. The format allows about a million rows.

    Numeric cells in the date column are formatted as dates. Other cells keep their stored values.
    """
    date_header = SHEET_HEADERS["tanggal_kejadian"]
    epoch = _SERIAL_EPOCH

    def format_serial_date(serial: str) -> str:
        if not 0 < float(serial) < (date.max - epoch).days:
            return serial
        return f"{epoch + timedelta(float(serial)):%d/%m/%Y}"

    def extract_text(element: ElementTree.Element) -> str:
        return "".join(node.text or "" for node in element.iterfind(".//{*}t"))

    def parse_cells(
        row: ElementTree.Element, shared_strings: list[str], header: list
    ) -> list[str | None]:
        cells = []
        for cell in row.iterfind("{*}c"):
            column_no = 0
            for letter in cell.get("r", "").rstrip("0123456789"):
                column_no = 26 * column_no + ord(letter) - ord("A") + 1
            cells += [None] * (column_no - 1 - len(cells))
            value = cell.findtext("{*}v")
            if (
                value
                and cell.get("t", "n") == "n"
                and header[len(cells) :][:1] == [date_header]
            ):
                value = format_serial_date(value)
            cells.append(
                shared_strings[int(value)]
                if cell.get("t") == "s"
                else value or extract_text(cell)
            )
        return cells

    def parse_worksheet(content: bytes) -> Iterator[tuple[int, list[str | None]]]:
        with zipfile.ZipFile(io.BytesIO(content)) as workbook:
            shared_strings, header, line_no = [], [], 0
            if "xl/sharedStrings.xml" in workbook.namelist():
                shared_strings = list(
                    map(
                        extract_text,
                        ElementTree.XML(workbook.read("xl/sharedStrings.xml")),
                    )
                )
            for _, element in ElementTree.iterparse(
                workbook.open("xl/worksheets/sheet1.xml")
            ):
                if element.tag.endswith("}row"):
                    cells, line_no = (
                        parse_cells(element, shared_strings, header),
                        line_no + 1,
                    )
                    header = cells if line_no == 2 else header
                    yield line_no, cells
                    element.clear()

    def parse_workbooks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_path, content in zip(batch["file_path"], batch["content"]):
                if lines := [(file_path, *line) for line in parse_worksheet(content)]:
                    yield pd.DataFrame(lines, columns=["file_path", "line_no", "cells"])

    workbooks = (
        spark.read.format("binaryFile")
        .load(path)
        .select("_metadata.file_path", "content")
    )
    lines = workbooks.mapInPandas(
        parse_workbooks, "file_path string, line_no bigint, cells array<string>"
    )
    lines_with_ids = lines.join(_assign_sheet_ids(spark, path), "file_path")
    return lines_with_ids.select("sheet_id", "line_no", "cells")


def _assign_sheet_ids(spark: SparkSession, path: str) -> DataFrame:
    file_paths = (
        spark.read.format("binaryFile").load(path).select("_metadata.file_path")
    )
    sheet_ids = OrderedGroups(file_paths, [], ["file_path"]).running_totals(
        file_paths, {"sheet_id": F.lit(1)}
    )
    return materialize(sheet_ids.select("file_path", "sheet_id"))


READERS = {"json": read_json_sheets, "csv": read_csv_sheets, "xlsx": read_workbooks}
