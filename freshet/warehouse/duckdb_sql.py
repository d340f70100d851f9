"""DuckDB reference queries that compute each warehouse job's expected output from the input tables.

Surrogate keys are non-deterministic, so the queries omit them.
"""

from freshet.cleaning.duckdb_sql import (
    CLEAN_ENVIRONMENT,
    DAILY_WEATHER,
    FEATURES,
    FLOOD_EVENTS,
    clean_readings_sql,
    round_half_even_sql,
    season,
    standardize_name_sql,
)

DATES = f"""
SELECT tanggal, day(tanggal)::INTEGER AS hari, month(tanggal)::INTEGER AS bulan,
       year(tanggal)::INTEGER AS tahun, quarter(tanggal)::INTEGER AS kuartal,
       ['Januari', 'Februari', 'Maret', 'April', 'Mei', 'Juni', 'Juli', 'Agustus', 'September',
        'Oktober', 'November', 'Desember'][month(tanggal)] AS nama_bulan,
       ['Senin', 'Selasa', 'Rabu', 'Kamis', 'Jumat', 'Sabtu', 'Minggu'][isodow(tanggal)]
           AS nama_hari,
       {season("month(tanggal)")} AS musim, if(month(tanggal) <= 6, 1, 2) AS semester,
       strftime(tanggal, '%W')::INTEGER AS minggu_ke, false AS is_libur
FROM (SELECT tanggal FROM ({FLOOD_EVENTS})
      UNION SELECT tanggal FROM ({CLEAN_ENVIRONMENT})
      UNION SELECT tanggal FROM ({clean_readings_sql()}))
WHERE tanggal IS NOT NULL
"""

LOCATIONS = f"""
SELECT provinsi, kabupaten, kecamatan, latitude, longitude,
       coalesce(pulau, 'Lainnya') AS pulau, 'Sedang' AS zona_risiko
FROM (SELECT 0 AS origin, provinsi, kabupaten FROM ({FLOOD_EVENTS})
      UNION ALL BY NAME
      SELECT 1 AS origin, *, kota_kabupaten AS kabupaten FROM ({DAILY_WEATHER}))
LEFT JOIN province_islands USING (provinsi)
WHERE provinsi IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY provinsi, kabupaten, kecamatan
                           ORDER BY origin, kelurahan_desa NULLS LAST, latitude, longitude) = 1
"""

LOCATION_WEATHER = f"""
SELECT tanggal, provinsi, kota_kabupaten AS kabupaten, kecamatan, suhu_celcius, kelembapan_persen,
       curah_hujan_mm, kecepatan_angin_kmh AS kecepatan_angin, kondisi_cuaca
FROM ({DAILY_WEATHER})
WHERE provinsi IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tanggal, provinsi, kota_kabupaten, kecamatan
    ORDER BY kelurahan_desa NULLS LAST, latitude, longitude, label_banjir) = 1
"""

FIRST_LOADED_WEATHER = f"""
WITH winning_readings AS (
    SELECT *, date_trunc('month', received_at)::DATE AS load_month
    FROM ({clean_readings_sql()})
    WHERE provinsi IS NOT NULL
    QUALIFY rank() OVER (
        PARTITION BY tanggal, provinsi, kota_kabupaten, kecamatan
        ORDER BY load_month, kelurahan_desa NULLS LAST, latitude, longitude, label_banjir) = 1)
SELECT tanggal, provinsi, kota_kabupaten AS kabupaten, kecamatan,
       {round_half_even_sql("avg(suhu_celcius)")} AS suhu_celcius,
       {round_half_even_sql("avg(kelembapan_persen)")} AS kelembapan_persen,
       {round_half_even_sql("coalesce(sum(curah_hujan_mm), 0)")} AS curah_hujan_mm,
       {round_half_even_sql("avg(kecepatan_angin_kmh)")} AS kecepatan_angin,
       first(kondisi_cuaca ORDER BY votes DESC, kondisi_cuaca) AS kondisi_cuaca, load_month
FROM (SELECT *, count(kondisi_cuaca) OVER (
                 PARTITION BY tanggal, provinsi, kota_kabupaten, kecamatan, kondisi_cuaca) AS votes
      FROM winning_readings)
GROUP BY tanggal, provinsi, kota_kabupaten, kecamatan, load_month
"""

TERRAIN_PROFILES = f"""
SELECT kabupaten, kecamatan, count(*) AS records, median(elevation) AS elevation,
       median(slope) AS slope, median(ndvi) AS ndvi, median(soil_moisture) AS soil_moisture,
       first(landcover_class ORDER BY votes DESC, landcover_class) AS landcover_class
FROM (SELECT *, count(landcover_class) OVER (
                    PARTITION BY kabupaten, kecamatan, landcover_class) AS votes
      FROM ({CLEAN_ENVIRONMENT}))
GROUP BY kabupaten, kecamatan
"""

DISTRICT_LOCATIONS = f"""
SELECT kabupaten, provinsi, kecamatan, count(*) OVER district AS candidates,
       count(DISTINCT provinsi) OVER district AS provinces
FROM ({LOCATIONS})
WHERE kabupaten IS NOT NULL
WINDOW district AS (PARTITION BY kabupaten)
QUALIFY row_number() OVER (district ORDER BY kecamatan IS NOT NULL, provinsi, kecamatan) = 1
"""

DISTRICT_TERRAIN = f"""
SELECT place.provinsi, kabupaten, place.kecamatan, profile.kecamatan AS profile_kecamatan,
       elevation, slope, ndvi, soil_moisture, landcover_class
FROM ({TERRAIN_PROFILES}) profile JOIN ({DISTRICT_LOCATIONS}) place USING (kabupaten)
QUALIFY row_number() OVER (PARTITION BY kabupaten ORDER BY profile.kecamatan NULLS LAST) = 1
"""

MONTHLY_IMPACTS = f"""
SELECT kabupaten, tahun, bulan, count(*) AS flood_events,
       sum(COLUMNS('^(korban|rumah|fasum)_'))::BIGINT
FROM ({FLOOD_EVENTS})
WHERE kabupaten IS NOT NULL
GROUP BY kabupaten, tahun, bulan
"""


def _location_join_condition(left: str, right: str) -> str:
    join_keys = ("provinsi", "kabupaten", "kecamatan")
    return " AND ".join(
        f"{left}.{key} IS NOT DISTINCT FROM {right}.{key}" for key in join_keys
    )


FACTS = f"""
SELECT record_no, record.tanggal, place.provinsi, place.kabupaten, place.kecamatan,
       weather.tanggal IS NOT NULL AS has_weather,
       coalesce(weather.curah_hujan_mm, avg_rainfall) AS curah_hujan_mm, avg_rainfall, max_rainfall,
       coalesce(weather.suhu_celcius, avg_temperature) AS suhu_celcius,
       coalesce(weather.kelembapan_persen, soil_moisture) AS kelembapan_persen, kecepatan_angin,
       coalesce(weather.kondisi_cuaca, 'Normal/Tidak Diketahui') AS kondisi_cuaca,
       hujan_lag1, hujan_lag3, hujan_lag7, rolling_avg_3, rolling_avg_7, rolling_avg_14,
       elevation, slope, ndvi, soil_moisture, landcover_class,
       flood_events IS NOT NULL AS terjadi_banjir,
       coalesce(korban_meninggal, 0) AS korban_meninggal,
       coalesce(korban_hilang, 0) AS korban_hilang, coalesce(korban_terluka, 0) AS korban_terluka,
       coalesce(rumah_rusak, 0) AS rumah_rusak, coalesce(rumah_terendam, 0) AS rumah_terendam,
       coalesce(fasum_rusak, 0) AS fasum_rusak, status_risiko, label_banjir
FROM ({FEATURES}) record
JOIN ({DISTRICT_LOCATIONS}) place ON place.kabupaten = record.kabupaten
LEFT JOIN ({LOCATION_WEATHER}) weather
       ON weather.tanggal = record.tanggal AND {_location_join_condition("weather", "place")}
LEFT JOIN ({MONTHLY_IMPACTS}) impacts
       ON impacts.kabupaten = record.kabupaten
      AND impacts.tahun = record.tahun AND impacts.bulan = record.bulan
WHERE record.tanggal IS NOT NULL
"""

ANALYSIS_VIEW = f"""
SELECT record_no, tahun, bulan, nama_bulan, musim, fact.provinsi, fact.kabupaten, fact.kecamatan,
       coalesce(pulau, 'Lainnya') AS pulau, fact.curah_hujan_mm, avg_rainfall, max_rainfall,
       rolling_avg_7, elevation, ndvi, slope, soil_moisture, landcover_class, terjadi_banjir,
       label_banjir, status_risiko, korban_meninggal, korban_hilang, korban_terluka, rumah_rusak,
       rumah_terendam, NULL::DOUBLE AS skor_anomali, false AS is_anomali,
       weather.kondisi_cuaca, weather.kelembapan_persen, weather.kecepatan_angin
FROM ({FACTS}) fact
JOIN ({DATES}) calendar ON calendar.tanggal = fact.tanggal
LEFT JOIN province_islands island ON island.provinsi = fact.provinsi
LEFT JOIN ({LOCATION_WEATHER}) weather
       ON weather.tanggal = fact.tanggal AND {_location_join_condition("weather", "fact")}
"""

_TABLE_QUERIES = {
    "stg_incidents": FLOOD_EVENTS,
    "stg_environment": CLEAN_ENVIRONMENT,
    "stg_weather": DAILY_WEATHER,
    "dim_date": DATES,
    "dim_location": LOCATIONS,
    "dim_weather": LOCATION_WEATHER,
    "dim_environment": DISTRICT_TERRAIN,
    "fact_flood": FACTS,
}
_TABLE_CTES = "WITH " + ", ".join(
    f"{name} AS ({query})" for name, query in _TABLE_QUERIES.items()
)

TABLE_COUNTS = _TABLE_CTES + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, count(*) AS distinct_ids FROM {name}"
    for name in _TABLE_QUERIES
)

STAGING_COLUMN_WIDTHS = _TABLE_CTES + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {width} AS width,
               count(*) AS row_count, count({column}) AS filled,
               count(*) FILTER (length({column}) > {width}) AS values_cut,
               max(length(left({column}, {width})))::INTEGER AS longest
        FROM {table}"""
    for table, column, width in (
        ("stg_incidents", "kejadian", 50),
        ("stg_incidents", "kabupaten", 150),
        ("stg_incidents", "provinsi", 120),
        ("stg_environment", "kabupaten", 150),
        ("stg_environment", "kecamatan", 150),
        ("stg_environment", "landcover_class", 60),
        ("stg_weather", "provinsi", 120),
        ("stg_weather", "kota_kabupaten", 150),
        ("stg_weather", "kecamatan", 150),
        ("stg_weather", "kelurahan_desa", 150),
        ("stg_weather", "kondisi_cuaca", 60),
    )
)

FOREIGN_KEY_USAGE = _TABLE_CTES + " UNION ALL ".join(
    f"""SELECT '{child}' AS child_table, '{parent}' AS parent_table, count(*) AS child_rows,
               count(*) - count({key_expr}) AS null_refs, 0::BIGINT AS orphans,
               count(DISTINCT {key_expr}) AS parents_used,
               (SELECT count(*) FROM {parent}) - parents_used AS parents_unused
        FROM {child}"""
    for child, parent, key_expr in (
        ("fact_flood", "dim_date", "tanggal"),
        ("fact_flood", "dim_location", "kabupaten"),
        ("fact_flood", "dim_weather", "if(has_weather, (kabupaten, tanggal), NULL)"),
        ("fact_flood", "dim_environment", "kabupaten"),
        ("dim_weather", "dim_location", "[provinsi, kabupaten, kecamatan]"),
        ("dim_environment", "dim_location", "kabupaten"),
    )
)


def latest_valid_score_sql(score: str) -> str:
    """Return SQL that selects each record's latest valid delivered value of ``score``."""
    is_valid = f"{score} BETWEEN 0 AND 1 AND NOT isnan({score})"
    if score == "prediksi_rf":
        is_valid = "prediksi_rf IN ('rendah', 'sedang', 'tinggi', 'kritis')"
    return f"""
    SELECT record_no, {score}, scored_at AS {score}_at FROM score_deliveries
    WHERE {is_valid}
    QUALIFY row_number() OVER (PARTITION BY record_no ORDER BY scored_at DESC, delivery_id DESC) = 1
    """


MERGED_SCORES = f"""
SELECT record_no, tanggal, kabupaten, status_risiko, prediksi_rf, prediksi_lstm, skor_anomali,
       coalesce(skor_anomali >= 0.5, false) AS is_anomali,
       greatest(prediksi_rf_at, prediksi_lstm_at, skor_anomali_at) AS last_scored_at
FROM ({FACTS})
LEFT JOIN ({latest_valid_score_sql("prediksi_rf")}) USING (record_no)
LEFT JOIN ({latest_valid_score_sql("prediksi_lstm")}) USING (record_no)
LEFT JOIN ({latest_valid_score_sql("skor_anomali")}) USING (record_no)
"""

_STANDARDIZED_REGISTER = f"""
SELECT id_lokasi, {standardize_name_sql("provinsi")} AS provinsi, {standardize_name_sql("kabupaten")} AS kabupaten,
       {standardize_name_sql("kecamatan")} AS kecamatan
FROM location_register
"""

MERGED_REGISTER = f"""
SELECT id_lokasi AS stored_id, provinsi, kabupaten, kecamatan,
       latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude, zona_risiko
FROM location_register
UNION ALL
SELECT NULL, seen.* EXCLUDE (pulau)
FROM ({LOCATIONS}) seen ANTI JOIN ({_STANDARDIZED_REGISTER}) kept ON {_location_join_condition("seen", "kept")}
"""

RESOLVED_WEATHER_LOCATIONS = f"""
WITH places AS (
    SELECT provinsi, kabupaten, kecamatan, count(*) AS readings
    FROM (SELECT {standardize_name_sql("provinsi")} AS provinsi, {standardize_name_sql("kota_kabupaten")} AS kabupaten,
                 {standardize_name_sql("kecamatan")} AS kecamatan
          FROM weather_readings)
    GROUP BY ALL),
candidates AS (
    SELECT places.*, id_lokasi,
           CASE WHEN id_lokasi IS NULL THEN NULL
                WHEN {_location_join_condition("places", "kept")} THEN 1
                WHEN kept.kecamatan IS NOT NULL THEN NULL
                WHEN kept.kabupaten IS NOT DISTINCT FROM places.kabupaten THEN 2
                WHEN kept.kabupaten IS NULL THEN 3 END AS closeness
    FROM places LEFT JOIN ({_STANDARDIZED_REGISTER}) kept ON kept.provinsi = places.provinsi)
SELECT provinsi, kabupaten AS kota_kabupaten, kecamatan, readings,
       first(id_lokasi ORDER BY closeness, id_lokasi) FILTER (closeness IS NOT NULL) AS id_lokasi,
       min(closeness) AS match_level
FROM candidates
GROUP BY provinsi, kabupaten, kecamatan, readings
"""
