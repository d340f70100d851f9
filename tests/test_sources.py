"""Test CSV and spreadsheet ingestion. All reports and names are synthetic."""

import math
import zipfile
from datetime import date, datetime

import pytest
from pyspark.sql.types import StructType

from freshet.cleaning.incidents import clean_incidents
from freshet.cleaning.queries import sheet_flood_events
from freshet.sources.csv_files import read_csv, read_csv_by_header, write_csv
from freshet.sources.extract import (
    ENVIRONMENT,
    INCIDENTS,
    MAIN_SOURCES,
    MissingSourcesError,
    SourceFolder,
    extraction_report,
)
from freshet.sources.sheets import SHEET_HEADERS, flood_reports_in_sheets
from freshet.sources.tables import read_table
from tests.support import assert_same_rows, create_df, collect_tuples, write_tables

SPREADSHEET_XML = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        None,
        "",
        " a ",
        '"',
        '""',
        'x, "y"\n',
        "a\r\nb",
        "a\rb",
        "\\",
        "#1",
        "\té\xa0",
        "nan",
    ]
    numbers = [None, 0.1 + 0.2, math.inf, -math.inf, 1e-300, -9999.0] * 2
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    records = [
        (text, number, timestamp, timestamp.date())
        for text, number in zip(texts, numbers)
    ]
    df = create_df(
        spark, records, "text string, number double, at timestamp_ntz, day date"
    )
    write_csv(df.coalesce(2), str(tmp_path / "out"))
    assert_same_rows(read_csv(spark, str(tmp_path / "out"), df.schema), records)


def test_error_lists_all_missing_sources(spark, tmp_path):
    (tmp_path / "environment_monthly.csv").touch()
    with pytest.raises(
        MissingSourcesError, match="incident_reports.csv, .*weather_readings.csv$"
    ):
        extraction_report(SourceFolder(spark, str(tmp_path), "csv"))


def test_csv_sources_without_unused_columns_match_parquet(spark, odd_dir, tmp_path):
    csv_sources = SourceFolder(spark, str(tmp_path), "csv")
    for source in MAIN_SOURCES.values():
        df = read_table(spark, odd_dir, source.table).drop(*source.unused)
        write_csv(df.select(*reversed(df.columns)), csv_sources.path(source))
    expected = collect_tuples(extraction_report(SourceFolder(spark, odd_dir)))
    assert_same_rows(extraction_report(csv_sources), expected)


def test_extraction_counts_values_in_flood_reports_only(spark, tmp_path):
    reports = [
        (1, None, "Banjir", " "),
        (2, None, "banjir rob", ""),
        (3, None, "Gempa", "A"),
    ]
    records = [{"record_no": 1, "lat": math.nan}, {"record_no": 2, "lat": math.inf}]
    data_dir = write_tables(
        tmp_path, incident_reports=reports, environment_monthly=records
    )
    column_stats = set(collect_tuples(extraction_report(SourceFolder(spark, data_dir))))
    assert {
        ("incidents", "kabupaten", 3, 2, 1),
        ("environment", "latitude", 2, 2, 1),
    } <= column_stats
    assert len(column_stats) == 41


def test_reads_csv_with_alternate_headers_and_no_record_numbers(spark, tmp_path):
    (tmp_path / "environment_monthly.csv").write_bytes(
        b"NAME_2,NAME_3,avg_rainfall,max_rainfall,avg_temperature,elevation,landcover_class,ndvi,"
        b"slope,soil_moisture,year,month,banjir,lat,long\r\n"
        b"Z,A,1,2,3,4,Rawa,0.5,6,7,2021,2,1,-6.5,107.25\r\n"
        b"A,A,?,2,3,4,Rawa,0.5,6,7,2021,1,0,-6.5,107.25\r\n"
    )
    records_df = (
        SourceFolder(spark, str(tmp_path), "csv").read(ENVIRONMENT).orderBy("record_no")
    )
    actual = collect_tuples(
        records_df.select("kabupaten", "avg_rainfall", "bulan", "longitude")
    )
    assert actual == [("Z", 1.0, 2, 107.25), ("A", None, 1, 107.25)]


def test_csv_labels_accept_decimals_and_booleans(spark, tmp_path):
    (tmp_path / "labels.csv").write_text("banjir\n1\n1.0\nTrue\nFalse\nNaN\nbanyak\n")
    schema = StructType.fromDDL("banjir int")
    labels_df = read_csv_by_header(spark, str(tmp_path / "labels.csv"), schema, {})
    assert collect_tuples(labels_df) == [(1,), (1,), (1,), (0,), (None,), (None,)]


def test_rejects_csv_missing_required_columns(spark, tmp_path):
    (tmp_path / "incident_reports.csv").write_text("kejadian,kabupaten\nBanjir,A\n")
    with pytest.raises(
        ValueError, match="lacks the columns tanggal_kejadian, provinsi"
    ):
        SourceFolder(spark, str(tmp_path), "csv").read(INCIDENTS)


def test_islands_default_to_indonesia(spark, tmp_path):
    assert ("Jawa Barat", "Jawa") in collect_tuples(
        SourceFolder(spark, str(tmp_path)).islands()
    )


def test_each_sheet_is_parsed_with_its_own_header(spark):
    sheets = {
        1: [
            ["Banjir"],
            ["Kejadian", "Kabupaten", "Kabupaten", "provinsi"],
            ["BANJIR", " a ", "b", "c"],
            ["Gempa", "a"],
            ["banjir"],
        ],
        2: [["Rekap"], ["Provinsi", "Kabupaten"], ["P", ""], []],
        3: [["Rekap"], ["Kejadian"]],
    }
    lines = [
        (sheet, 10 * i, cells)
        for sheet, rows in sheets.items()
        for i, cells in enumerate(rows)
    ]
    reports_df = flood_reports_in_sheets(
        create_df(spark, reversed(lines), "incident_sheets")
    )
    assert_same_rows(
        reports_df.select("sheet_id", "line_no", "kejadian", "kabupaten", "provinsi"),
        [
            (1, 20, "BANJIR", " a ", None),
            (1, 40, "banjir", None, None),
            (2, 20, None, None, "P"),
            (2, 30, None, None, None),
        ],
    )


def test_deduplication_across_sheets_keeps_first_report(spark, tmp_path):
    header = ["Tanggal Kejadian", "Kabupaten", "Meninggal"]
    lines = [
        (sheet, i, cells)
        for sheet in (1, 2)
        for i, cells in enumerate([["Rekap"], header])
    ]
    lines += [
        (1, 9, ["2/1/2020", "a", "1"]),
        (2, 3, ["02/01/2020", "A", "7"]),
        (2, 4, ["Jumlah"]),
    ]
    events_df = sheet_flood_events(spark, write_tables(tmp_path, incident_sheets=lines))
    actual = collect_tuples(
        events_df.select("report_no", "tanggal", "kejadian", "korban_meninggal")
    )
    assert actual == [(1, date(2020, 1, 2), "Banjir", 1)]


def read_events(sources):
    events_df = clean_incidents(sources.read(INCIDENTS))
    return events_df.select("tanggal", "kabupaten", "korban_meninggal")


def test_reads_sheets_saved_as_csv(spark, tmp_path):
    csv_dir = tmp_path / "incident_sheets.csv"
    csv_dir.mkdir()
    (csv_dir / "a.csv").write_text(
        '"Rekap,\nposko"\nKejadian,Tanggal Kejadian,Kabupaten,Meninggal\n'
        'Banjir,1/2/2020,"hulu, hilir",3\nBanjir,1/2/2020,"hulu, hilir",4\nGempa,2/2/2020,a,1\n'
    )
    (csv_dir / "b.csv").write_text("Rekap\nKabupaten,Tanggal Kejadian\nb,3/2/2020\n")
    assert_same_rows(
        read_events(SourceFolder(spark, str(tmp_path), sheet_format="csv")),
        [(date(2020, 2, 1), "Hulu, Hilir", 3), (date(2020, 2, 3), "B", 0)],
    )


def test_sheet_with_100_columns_is_not_truncated(spark, tmp_path):
    empty_columns = "," * 97
    (tmp_path / "incident_sheets.csv").write_bytes(
        f'\ufeff"Rekap\n"\r\nTanggal Kejadian,Kabupaten,{empty_columns}Meninggal\r\n\r\n'
        f'1/2/2020,"a ""b""",5" deep{empty_columns}9\r\n12345,c'.encode()
    )
    events_df = read_events(SourceFolder(spark, str(tmp_path), sheet_format="csv"))
    assert collect_tuples(events_df) == [(date(2020, 2, 1), 'A "B"', 9)]


@pytest.mark.parametrize("table", ["incident_sheets", "incident_reports"])
def test_file_name_order_determines_first_report(spark, tmp_path, table):
    is_sheet = table == "incident_sheets"
    header = "Rekap\n" * is_sheet + ",".join(
        SHEET_HEADERS.values() if is_sheet else SHEET_HEADERS
    )
    (csv_dir := tmp_path / f"{table}.csv").mkdir()
    for file_number in range(1, 7):
        line = f"\n1/2/2020,Banjir,Hulu,Barat,{file_number},0,0,0,0,0"
        (csv_dir / f"{file_number:02}.csv").write_text(header + line * file_number)
    sources = SourceFolder(spark, str(tmp_path), "csv", "csv" if is_sheet else None)
    events_df = clean_incidents(sources.read(INCIDENTS))
    assert collect_tuples(events_df.select("report_no", "korban_meninggal")) == [(1, 1)]


def test_reads_workbook_with_shared_strings_missing_cells_and_dates(spark, tmp_path):
    shared_strings = [
        "Rekap",
        "Tanggal Kejadian",
        "Kabupaten",
        "Meninggal",
        "05/03/2021",
    ]
    rows = [
        '<c r="A1" t="s"><v>0</v></c>',
        '<c r="A2" t="s"><v>1</v></c><c r="C2" t="s"><v>2</v></c><c r="AB2" t="s"><v>3</v></c>',
        '<c r="A3"><v>43832.5</v></c><c r="C3" t="inlineStr"><is><t>wéda</t></is></c>',
        '<c r="A4" t="s"><v>4</v></c><c r="B4"/><c r="AB4"><v>2</v></c>',
    ]
    with zipfile.ZipFile(tmp_path / "incident_sheets.xlsx", "w") as workbook:
        strings_xml = "".join(f"<si><t>{text}</t></si>" for text in shared_strings)
        rows_xml = "".join(f"<row>{cells}</row>" for cells in rows)
        workbook.writestr(
            "xl/sharedStrings.xml", f"<sst {SPREADSHEET_XML}>{strings_xml}</sst>"
        )
        workbook.writestr(
            "xl/worksheets/sheet1.xml",
            f"<worksheet {SPREADSHEET_XML}><sheetData>{rows_xml}</sheetData></worksheet>",
        )
    assert_same_rows(
        read_events(SourceFolder(spark, str(tmp_path), sheet_format="xlsx")),
        [(date(2020, 1, 2), "Wéda", 0), (date(2021, 3, 5), None, 2)],
    )


def test_large_partition_is_split_into_files_for_parallel_reads(spark, tmp_path):
    df = spark.range(300_000, numPartitions=1)
    write_csv(df, str(tmp_path / "out"))
    actual_df = read_csv(spark, str(tmp_path / "out"), df.schema)
    assert actual_df.rdd.getNumPartitions() == 2
    assert collect_tuples(actual_df.selectExpr("count(id)", "sum(id)")) == [
        (300_000, sum(range(300_000)))
    ]
