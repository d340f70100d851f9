"""Independent DuckDB SQL reference implementations of the reports over the input tables."""

from freshet.cleaning.duckdb_sql import (
    CLEAN_ENVIRONMENT,
    DAILY_WEATHER,
    FEATURES,
    FLOOD_EVENTS,
    LEVELS,
    risk,
    round_half_even_sql,
)
from freshet.warehouse.duckdb_sql import ANALYSIS_VIEW, FACTS

MOST_FLOODED_PROVINCES = f"""
SELECT provinsi, row_number() OVER (ORDER BY count(*) DESC, provinsi)::INTEGER AS rank_no,
       count(*) AS flood_events, rank_no <= 3 AS highlighted
FROM ({FLOOD_EVENTS})
WHERE provinsi IS NOT NULL
GROUP BY provinsi
QUALIFY rank_no <= 15
"""

FLOODS_PER_YEAR = f"""
SELECT tahun, count(*) AS flood_events, sum(korban_meninggal)::BIGINT AS korban_meninggal
FROM ({FLOOD_EVENTS})
GROUP BY tahun
"""

RISK_LEVEL_SHARES = f"""
SELECT status_risiko, level_order, count(record_no) AS records,
       100e0 * records / nullif((SELECT count(*) FROM environment_monthly), 0) AS share_percent
FROM {LEVELS} levels(status_risiko, level_order)
LEFT JOIN ({CLEAN_ENVIRONMENT}) USING (status_risiko)
GROUP BY status_risiko, level_order
"""

RAIN_BOXPLOT_STATS = f"""
WITH rain AS (
    SELECT if(label_banjir, 'Banjir', 'Tidak Banjir') AS status, avg_rainfall AS mm
    FROM ({CLEAN_ENVIRONMENT}) WHERE avg_rainfall IS NOT NULL),
quartiles AS (
    SELECT status, quantile_cont(mm, 0.25) AS q1, quantile_cont(mm, 0.5) AS median_rain,
           quantile_cont(mm, 0.75) AS q3
    FROM rain GROUP BY status)
SELECT status, count(*) AS records, min(mm) AS min_rain, q1, median_rain, q3, max(mm) AS max_rain,
       min(mm) FILTER (inside) AS lower_whisker, max(mm) FILTER (inside) AS upper_whisker,
       count(*) FILTER (NOT inside) AS outliers
FROM (SELECT *, mm BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
      FROM rain JOIN quartiles USING (status))
GROUP BY status, q1, median_rain, q3
"""

RAIN_OUTLIERS = f"""
SELECT record_no, kabupaten, kecamatan, tanggal, status, avg_rainfall
FROM ({CLEAN_ENVIRONMENT}) JOIN ({RAIN_BOXPLOT_STATS}) ON (status = 'Banjir') = label_banjir
WHERE avg_rainfall NOT BETWEEN lower_whisker AND upper_whisker
"""

_CORRELATION_COLUMNS = (
    "avg_rainfall, max_rainfall, avg_temperature, elevation, ndvi, slope, soil_moisture, "
    "rolling_avg_7, risiko_index"
)

FEATURE_CORRELATIONS = f"""
WITH cells AS (
    UNPIVOT (SELECT record_no, {_CORRELATION_COLUMNS} FROM ({FEATURES})) ON {_CORRELATION_COLUMNS}
    INTO NAME feature VALUE amount),
measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS pairs,
           CASE WHEN count(DISTINCT a.amount) > 1 AND count(DISTINCT b.amount) > 1
                THEN {round_half_even_sql("corr(a.amount, b.amount)", 2)} END AS correlation
    FROM cells a JOIN cells b USING (record_no)
    GROUP BY a.feature, b.feature)
SELECT feature_a, feature_b, coalesce(pairs, 0) AS pairs, correlation
FROM (SELECT feature_a, unnest(split('{_CORRELATION_COLUMNS}', ', ')) AS feature_b
      FROM (SELECT unnest(split('{_CORRELATION_COLUMNS}', ', ')) AS feature_a))
LEFT JOIN measured USING (feature_a, feature_b)
"""

WEATHER_PER_DAY = f"""
SELECT tanggal, count(*) AS daily_rows, avg(curah_hujan_mm) AS curah_hujan_mm,
       avg(suhu_celcius) AS suhu_celcius, avg(kelembapan_persen) AS kelembapan_persen
FROM ({DAILY_WEATHER})
GROUP BY tanggal
"""

MOST_AFFECTED_PROVINCES = f"""
SELECT provinsi, row_number() OVER (ORDER BY count(*) DESC, provinsi)::INTEGER AS rank_no,
       count(*) AS total, sum(korban_meninggal)::BIGINT AS korban
FROM ({ANALYSIS_VIEW})
WHERE terjadi_banjir
GROUP BY provinsi
QUALIFY rank_no <= 10
"""

MEANS_BY_FLOOD_LABEL = f"""
SELECT label_banjir, {round_half_even_sql("avg(avg_rainfall)", 2)} AS avg_hujan,
       {round_half_even_sql("avg(elevation)", 2)} AS avg_elevasi
FROM ({ANALYSIS_VIEW})
GROUP BY label_banjir
"""

COUNTS_BY_SEASON_AND_RISK = f"""
SELECT musim, status_risiko, count(*) AS total FROM ({ANALYSIS_VIEW}) GROUP BY musim, status_risiko
"""

VIEW_ANALYSES = f"""
SELECT report, provinsi, label_banjir, musim, status_risiko, rank_no, total, korban, avg_hujan,
       avg_elevasi
FROM (SELECT 'view_top_provinces' AS report, * FROM ({MOST_AFFECTED_PROVINCES})
      UNION ALL BY NAME SELECT 'view_rain_by_label' AS report, * FROM ({MEANS_BY_FLOOD_LABEL})
      UNION ALL BY NAME SELECT 'view_season_risk' AS report, * FROM ({COUNTS_BY_SEASON_AND_RISK}))
"""

_YEAR_FILTER = "year(tanggal) BETWEEN 2021 AND 2023"
_PROVINCE_FILTER = "provinsi IN ('D.K. Jelvara', 'Tarumbe Barat', 'Selavi Barat')"

KEY_FIGURES = f"WITH floods AS ({FLOOD_EVENTS}), facts AS ({FACTS})" + " UNION ALL ".join(
    f"""SELECT '{name}' AS filter_name, count(*) AS flood_events,
               coalesce(sum(korban_meninggal), 0)::BIGINT AS korban_meninggal,
               coalesce(sum(rumah_terendam), 0)::BIGINT AS rumah_terendam,
               count(DISTINCT provinsi) AS provinces,
               (SELECT count(DISTINCT kabupaten) FROM facts
                WHERE status_risiko = 'kritis' AND {predicate}) AS critical_districts
        FROM floods WHERE {predicate}"""
    for name, predicate in (
        ("all", "true"),
        ("years", _YEAR_FILTER),
        ("selection", f"{_YEAR_FILTER} AND {_PROVINCE_FILTER}"),
    )
)

RANKINGS_FOR_ALL_YEAR_RANGES = f"""
WITH floods AS ({FLOOD_EVENTS}), years AS (SELECT DISTINCT tahun FROM floods)
SELECT low.tahun AS year_from, high.tahun AS year_to, provinsi,
       row_number() OVER (PARTITION BY low.tahun, high.tahun
                          ORDER BY count(*) DESC, provinsi)::INTEGER AS rank_no,
       count(*) AS flood_events, sum(korban_meninggal)::BIGINT AS korban_meninggal,
       sum(rumah_terendam)::BIGINT AS rumah_terendam, count(DISTINCT kabupaten) AS districts
FROM floods
JOIN years low ON low.tahun <= floods.tahun
JOIN years high ON high.tahun >= floods.tahun
WHERE provinsi IS NOT NULL
GROUP BY low.tahun, high.tahun, provinsi
"""

RAIN_BADGES = f"""
SELECT provinsi, tahun, count(*) AS records, avg(avg_rainfall) AS mean_rain,
       {risk("avg(avg_rainfall)")} AS status_risiko
FROM (SELECT provinsi, year(tanggal)::INTEGER AS tahun, avg_rainfall FROM ({FACTS}))
GROUP BY CUBE (provinsi, tahun)
HAVING count(*) > 0
"""

PLACES_PER_RISK_LEVEL = f"""
SELECT tanggal, counted AS status_risiko,
       count(DISTINCT kabupaten) FILTER (own = counted) AS districts,
       count(DISTINCT (kabupaten, kecamatan)) FILTER (own = counted AND kecamatan IS NOT NULL)
           AS subdistricts
FROM (SELECT tanggal, kabupaten, kecamatan, status_risiko AS own,
             unnest(['rendah', 'sedang', 'tinggi', 'kritis']) AS counted
      FROM ({CLEAN_ENVIRONMENT})
      WHERE tanggal IS NOT NULL AND kabupaten IS NOT NULL)
GROUP BY tanggal, counted
"""

EMERGENCIES = f"""
SELECT record_no, kabupaten, kecamatan, tanggal, status_risiko, avg_rainfall, max_rainfall,
       rolling_avg_7, soil_moisture, elevation, risiko_index
FROM ({FEATURES})
WHERE avg_rainfall > 50 OR avg_rainfall IS NULL
"""

ALERTS_AGAINST_FLOODS = """
SELECT model_name, level_alert, count(*) FILTER (here) AS cases,
       count(*) FILTER (here AND own IS NOT NULL AND score >= 0.5) AS flagged,
       count(*) FILTER (here AND label_banjir = 1) AS floods
FROM (
    SELECT *, own IS NOT DISTINCT FROM level_alert AS here
    FROM (SELECT *, unnest(['Normal', 'Waspada', 'Siaga', 'Awas', NULL]) AS level_alert,
                 CASE WHEN score <= 0 OR isnan(score) THEN NULL WHEN score <= 0.3 THEN 'Normal'
                      WHEN score <= 0.5 THEN 'Waspada' WHEN score <= 0.75 THEN 'Siaga'
                      WHEN score <= 1.01 THEN 'Awas' END AS own
          FROM holdout_scores))
GROUP BY model_name, level_alert
"""

INVESTIGATION_ROWS = f"""
SELECT record_no, kabupaten, kecamatan, tahun, bulan, musim, avg_rainfall, avg_temperature,
       elevation, ndvi, status_risiko, label_banjir
FROM ({CLEAN_ENVIRONMENT})
WHERE kabupaten = 'Kota Jelvara Raya' AND musim = 'Hujan' AND label_banjir
"""

SUMMARIES_FOR_ALL_FILTERS = f"""
SELECT kabupaten, musim, status_risiko, label_banjir, count(*) AS records,
       avg(avg_rainfall) AS mean_rain, count(DISTINCT kabupaten) AS districts
FROM ({CLEAN_ENVIRONMENT})
GROUP BY CUBE (kabupaten, musim, status_risiko, label_banjir)
HAVING count(*) > 0 AND (kabupaten IS NOT NULL OR grouping(kabupaten) = 1)
"""
