"""Independent DuckDB reference queries over the input tables for the end-to-end jobs."""

from freshet.cleaning.duckdb_sql import (
    CLEAN_ENVIRONMENT,
    DAILY_WEATHER,
    FLOOD_EVENTS,
    FLOOD_REPORTS,
    READING_TIME,
    clean_readings_sql,
)
from freshet.warehouse.duckdb_sql import DISTRICT_LOCATIONS, FACTS, TABLE_COUNTS

# For each source: the input rows, followed by the rows remaining after each check.
_ROWS_AFTER_CHECK = {
    "incidents": {
        "": "incident_reports",
        "not_flood": f"({FLOOD_REPORTS})",
        "bad_date": f"({FLOOD_REPORTS}) WHERE tanggal IS NOT NULL",
        "duplicate": f"({FLOOD_EVENTS})",
    },
    "weather": {
        "": "weather_readings",
        "bad_time": f"weather_readings WHERE {READING_TIME} IS NOT NULL",
        "missing_key": f"({clean_readings_sql()})",
    },
    "facts": {
        "": "environment_monthly",
        "no_date": f"({CLEAN_ENVIRONMENT}) WHERE tanggal IS NOT NULL",
        "no_location": f"({FACTS})",
    },
}

_ROW_COUNTS_AFTER_CHECK = " UNION ALL ".join(
    f"""SELECT '{source}' AS source_name, '{reason}' AS reason, {step_no} AS step_no,
               count(*) AS rows_out
        FROM {rows}"""
    for source, steps in _ROWS_AFTER_CHECK.items()
    for step_no, (reason, rows) in enumerate(steps.items())
)

DROP_COUNTS = f"""
SELECT source_name, reason, step_no,
       lag(rows_out) OVER (PARTITION BY source_name ORDER BY step_no) AS rows_in,
       rows_in - rows_out AS rows_dropped, rows_out
FROM ({_ROW_COUNTS_AFTER_CHECK})
QUALIFY step_no > 0
"""

RESUMED_LOAD_COUNTS = f"""
SELECT attempt, table_name, if(attempt >= written_by, loaded, 0) AS row_count,
       if(attempt = written_by, loaded, 0) AS rows_added
FROM (SELECT table_name, row_count AS loaded, unnest([1, 2, 3]) AS attempt,
             if(table_name IN ('dim_weather', 'dim_environment', 'fact_flood'), 2, 1) AS written_by
      FROM ({TABLE_COUNTS}))
"""

_WITH_DATASETS = f"""
WITH incidents AS ({FLOOD_EVENTS}), features AS ({CLEAN_ENVIRONMENT}), weather AS ({DAILY_WEATHER})
"""
_PLOTTABLE = (
    "elevation IS NOT NULL AND avg_rainfall IS NOT NULL AND kabupaten IS NOT NULL"
)
_BOXPLOT_GROUP_COUNT = "count(DISTINCT label_banjir) FILTER (avg_rainfall >= 0)"

_CHART_SIZES = " UNION ALL ".join(
    f"""SELECT '{chart}' AS chart, '{dataset}' AS dataset, count(*) AS source_rows,
               if(count(*) = 0, 0, {size})::BIGINT AS row_count
        FROM {dataset}"""
    for chart, dataset, size in (
        ("top_flood_provinces", "incidents", "least(15, count(DISTINCT provinsi))"),
        ("yearly_flood_trend", "incidents", "count(DISTINCT tahun)"),
        ("risk_distribution", "features", "4"),
        ("rain_box_by_flood", "features", _BOXPLOT_GROUP_COUNT),
        ("feature_correlation", "features", "81"),
        (
            "elevation_rain_sample",
            "features",
            f"least(3000, count(*) FILTER ({_PLOTTABLE}))",
        ),
        ("daily_weather_series", "weather", "count(DISTINCT tanggal)"),
    )
)

CHART_SIZES = _WITH_DATASETS + _CHART_SIZES

_YEAR_PROVINCE_FILTER = """
    tahun BETWEEN 2021 AND 2023 AND provinsi IN ('D.K. Jelvara', 'Tarumbe Barat', 'Selavi Barat')
"""
FILTERED_CHART_SIZES = f"""
WITH incidents AS (SELECT * FROM ({FLOOD_EVENTS}) WHERE {_YEAR_PROVINCE_FILTER}),
weather AS (SELECT * FROM ({DAILY_WEATHER}) WHERE {_YEAR_PROVINCE_FILTER}),
features AS (
    SELECT records.*
    FROM ({CLEAN_ENVIRONMENT}) records JOIN ({DISTRICT_LOCATIONS}) USING (kabupaten)
    WHERE {_YEAR_PROVINCE_FILTER})
{_CHART_SIZES}
"""

EXPORT_TOTALS = _WITH_DATASETS + " UNION ALL ".join(
    f"""SELECT '{report}' AS report, tahun, count(*) AS row_count,
               count(DISTINCT {district}) AS districts, sum({measure})::DOUBLE AS measure_total
        FROM {report} GROUP BY tahun"""
    for report, district, measure in (
        ("incidents", "kabupaten", "rumah_terendam"),
        ("features", "kabupaten", "avg_rainfall"),
        ("weather", "kota_kabupaten", "curah_hujan_mm"),
    )
)
