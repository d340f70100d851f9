"""Independent DuckDB SQL definitions of the models' training sets over the input tables."""

from freshet.cleaning.duckdb_sql import DAILY_WEATHER, FEATURES, LEVELS

RISK_EXAMPLES = f"""
SELECT * FROM (
    SELECT record_no, avg_rainfall, max_rainfall, avg_temperature, elevation, ndvi, slope,
           soil_moisture, bulan, musim_encoded, hujan_lag1, hujan_lag3, hujan_lag7,
           rolling_avg_3, rolling_avg_7, rolling_avg_14,
           if(lc_column = 'lc_built_up', 1, 0) AS lc_built_up,
           if(lc_column = 'lc_tree_cover', 1, 0) AS lc_tree_cover,
           if(lc_column = 'lc_cropland', 1, 0) AS lc_cropland,
           if(lc_column = 'lc_permanent_water_bodies', 1, 0) AS lc_permanent_water_bodies,
           if(lc_column = 'lc_unknown', 1, 0) AS lc_unknown,
           risiko_index, status_risiko, class_index
    FROM ({FEATURES}) JOIN {LEVELS} levels(status_risiko, class_index) USING (status_risiko))
WHERE COLUMNS(*) IS NOT NULL
"""

_ANOMALY_EXAMPLES = f"""
SELECT * FROM (
    SELECT avg_rainfall, max_rainfall, rolling_avg_3, rolling_avg_7, elevation, slope, ndvi,
           soil_moisture, musim_encoded, hujan_lag1, hujan_lag3, risiko_index, label_banjir
    FROM ({FEATURES}))
WHERE COLUMNS(*) IS NOT NULL
"""

ANOMALY_SOURCES = f"""
WITH daily AS ({DAILY_WEATHER}),
sources AS (
    SELECT 'features' AS source_name, 12 AS feature_count,
           (SELECT count(*) FROM environment_monthly) AS row_count, count(*) AS examples,
           count(*) FILTER (label_banjir) AS positives
    FROM ({_ANOMALY_EXAMPLES})
    UNION ALL
    SELECT 'weather', 4, (SELECT count(*) FROM daily), count(*), count(*) FILTER (label_banjir)
    FROM daily
    WHERE suhu_celcius + kelembapan_persen + curah_hujan_mm + kecepatan_angin_kmh IS NOT NULL)
SELECT *, (source_name = 'features') = (
           (SELECT count(*) FROM environment_monthly) > (SELECT greatest(50, count(*)) FROM daily)
       ) AS chosen
FROM sources
"""

_STEP = ", ".join(
    f"coalesce(last_value({name} IGNORE NULLS) OVER series, 0)::DOUBLE" for name in """
        avg_rainfall hujan_lag1 hujan_lag3 hujan_lag7 rolling_avg_3 rolling_avg_7 rolling_avg_14
        avg_temperature soil_moisture slope ndvi musim_encoded
    """.split()
)
_SERIES = "PARTITION BY kabupaten, kecamatan ORDER BY tahun NULLS LAST, bulan NULLS LAST, record_no"

LABELLED_WINDOWS = f"""
SELECT record_no, kabupaten, kecamatan,
       list(step) OVER ({_SERIES} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS history, label_banjir
FROM (SELECT *, [{_STEP}] AS step FROM ({FEATURES}) WINDOW series AS ({_SERIES}))
QUALIFY len(history) = 7
"""

CLASS_BALANCE = f"""
WITH members AS (
    SELECT 'risk' AS task, status_risiko AS class_name, 1 AS amount FROM ({RISK_EXAMPLES})
    UNION ALL SELECT 'anomaly', if(label_banjir, '1', '0'), 1 FROM ({_ANOMALY_EXAMPLES})
    UNION ALL SELECT 'sequence', if(label_banjir, '1', '0'), 1 FROM ({LABELLED_WINDOWS})
    UNION ALL SELECT 'risk', unnest(['rendah', 'sedang', 'tinggi', 'kritis']), 0
    UNION ALL SELECT 'anomaly', unnest(['0', '1']), 0
    UNION ALL SELECT 'sequence', unnest(['0', '1']), 0)
SELECT task, class_name, examples, 100 * examples / nullif(total, 0) AS share_percent,
       CASE WHEN task = 'risk' THEN total / nullif(filled * examples, 0)
            WHEN class_name = '0' THEN 1
            ELSE (total - examples) / greatest(examples, 1) END AS weight
FROM (SELECT task, class_name, sum(amount)::BIGINT AS examples,
             sum(sum(amount)) OVER (PARTITION BY task) AS total,
             sum(max(amount)) OVER (PARTITION BY task) AS filled
      FROM members GROUP BY task, class_name)
"""
