"""Independent reference implementations of the cleaning jobs in DuckDB SQL."""

_WHITESPACE_PATTERN = r"[\s\v\x{85}\p{Z}]"


def trim_sql(expr: str) -> str:
    """Return SQL that strips leading and trailing whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def standardize_name_sql(expr: str) -> str:
    """Return SQL that trims and title-cases a name, mapping blanks and placeholders to null."""
    tokens = rf"regexp_extract_all({trim_sql(expr)}, '\pL+|\PL+')"
    capitalized_token = (
        r"if(regexp_matches(run, '^\pL'), upper(run[1]) || lower(run[2:]), run)"
    )
    title_cased = f"array_to_string(list_transform({tokens}, lambda run: {capitalized_token}), '')"
    return f"list_filter([{title_cased}], lambda title: title NOT IN ('', 'Nan', 'None'))[1]"


def clip_sql(expr: str, low: str = "'-inf'", high: str = "'inf'") -> str:
    """Return SQL that clips ``expr`` to a range, yielding null if the result is not finite."""
    clipped = f"least(greatest({expr}, ({low})::DOUBLE), ({high})::DOUBLE)"
    return f"CASE WHEN NOT isnan({expr}) AND isfinite({clipped}) THEN {clipped} END"


def round_half_even_sql(expr: str, decimals: int = 3) -> str:
    """Return SQL that rounds ``expr`` half to even."""
    return f"(round_even(({expr}) * 1e{decimals}, 0) / 1e{decimals} + 0)"


def season(month: str) -> str:
    """Return SQL that maps a month to its season."""
    return f"""CASE WHEN {month} IN (11, 12, 1, 2, 3) THEN 'Hujan'
                    WHEN {month} BETWEEN 5 AND 9 THEN 'Kemarau' ELSE 'Peralihan' END"""


def risk(rainfall: str) -> str:
    """Return SQL that maps rainfall to a risk level."""
    return f"""CASE WHEN {rainfall} <= 20 THEN 'rendah' WHEN {rainfall} <= 50 THEN 'sedang'
                    WHEN {rainfall} <= 100 THEN 'tinggi' ELSE 'kritis' END"""


def _count(expr: str) -> str:
    decimal_pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    number = f"trunc(try_cast({trim_sql(expr)} AS DOUBLE))"
    return f"""CASE WHEN regexp_full_match({trim_sql(expr)}, '{decimal_pattern}')
                     AND {number} BETWEEN 0 AND 2147483647 THEN {number} ELSE 0 END::INTEGER"""


LEVELS = "(VALUES ('rendah', 0), ('sedang', 1), ('tinggi', 2), ('kritis', 3))"

PLACE_NAMES = f"""
SELECT raw_name, {standardize_name_sql("raw_name")} AS standard_name, lower(standard_name) AS match_key, uses
FROM (
    SELECT raw_name, count(*) AS uses
    FROM (
        SELECT unnest([provinsi, kabupaten]) AS raw_name FROM incident_reports
        UNION ALL SELECT unnest([name_2, name_3]) FROM environment_monthly
        UNION ALL SELECT unnest([provinsi, kota_kabupaten, kecamatan, kelurahan_desa])
                  FROM weather_readings)
    WHERE raw_name IS NOT NULL
    GROUP BY raw_name)
"""

FLOOD_REPORTS = rf"""
SELECT report_no,
       CASE WHEN regexp_full_match({trim_sql("tanggal_kejadian")}, '\d\d?/\d\d?/\d\d\d\d')
             AND NOT contains(tanggal_kejadian, '/0000')
            THEN try_strptime({trim_sql("tanggal_kejadian")}, '%d/%m/%Y')::DATE END AS tanggal,
       {standardize_name_sql("kejadian")} AS kejadian,
       {standardize_name_sql("kabupaten")} AS kabupaten,
       {standardize_name_sql("provinsi")} AS provinsi,
       {_count("meninggal")} AS korban_meninggal,
       {_count("hilang")} AS korban_hilang,
       {_count("terluka")} AS korban_terluka,
       {_count("rumah_rusak")} AS rumah_rusak,
       {_count("rumah_terendam")} AS rumah_terendam,
       {_count("fasum_rusak")} AS fasum_rusak
FROM incident_reports
WHERE incident_reports.kejadian ILIKE '%banjir%'
"""

FLOOD_EVENTS = f"""
SELECT *, year(tanggal)::INTEGER AS tahun, month(tanggal)::INTEGER AS bulan,
       {season("month(tanggal)")} AS musim, true AS terjadi_banjir
FROM ({FLOOD_REPORTS})
WHERE tanggal IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tanggal, provinsi, kabupaten ORDER BY report_no) = 1
"""

CLEAN_ENVIRONMENT = f"""
SELECT *, {risk("avg_rainfall")} AS status_risiko
FROM (
    SELECT record_no, {standardize_name_sql("name_2")} AS kabupaten, {standardize_name_sql("name_3")} AS kecamatan,
           {clip_sql("lat")} AS latitude, {clip_sql("lon")} AS longitude,
           {clip_sql("avg_rainfall", "0")} AS avg_rainfall,
           {clip_sql("max_rainfall", "0")} AS max_rainfall,
           {clip_sql("avg_temperature", "10", "50")} AS avg_temperature,
           {clip_sql("elevation", "0")} AS elevation,
           {clip_sql("ndvi", "-1", "1")} AS ndvi,
           {clip_sql("slope", "0", "90")} AS slope,
           {clip_sql("soil_moisture", "0", "100")} AS soil_moisture,
           {standardize_name_sql("landcover_class")} AS landcover_class, tahun, bulan,
           CASE WHEN bulan BETWEEN 1 AND 12 AND tahun BETWEEN 1678 AND 2261
                THEN make_date(tahun, bulan, 1) END AS tanggal,
           {season("bulan")} AS musim, coalesce(banjir <> 0, false) AS label_banjir
    FROM environment_monthly)
"""

READING_TIME = r"""
CASE WHEN regexp_full_match(waktu_lokal, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
      AND waktu_lokal NOT LIKE '0000%'
     THEN try_strptime(waktu_lokal, '%Y-%m-%d %H:%M:%S') END
"""


def clean_readings_sql(relation: str = "weather_readings") -> str:
    """Return SQL that selects and cleans the valid weather readings in ``relation``."""
    return f"""
    SELECT received_at, taken_at, taken_at::DATE AS tanggal,
           {standardize_name_sql("provinsi")} AS provinsi, {standardize_name_sql("kota_kabupaten")} AS kota_kabupaten,
           {standardize_name_sql("kecamatan")} AS kecamatan, {standardize_name_sql("kelurahan_desa")} AS kelurahan_desa,
           {round_half_even_sql("latitude")} AS latitude, {round_half_even_sql("longitude")} AS longitude,
           label_banjir <> 0 AS label_banjir, kondisi_cuaca,
           {clip_sql("suhu_celcius", "10", "50")} AS suhu_celcius,
           {clip_sql("kelembapan_persen", "0", "100")} AS kelembapan_persen,
           {clip_sql("curah_hujan_mm", "0")} AS curah_hujan_mm,
           {clip_sql("kecepatan_angin_kmh", "0")} AS kecepatan_angin_kmh
    FROM (SELECT *, {READING_TIME} AS taken_at FROM {relation}
          WHERE isfinite(latitude) AND isfinite(longitude) AND label_banjir IS NOT NULL)
    WHERE taken_at IS NOT NULL
    """


_DAY_KEY = """
provinsi, kota_kabupaten, kecamatan, kelurahan_desa, latitude, longitude, tanggal, label_banjir
"""

DAILY_WEATHER = f"""
SELECT {_DAY_KEY},
       {round_half_even_sql("avg(suhu_celcius)")} AS suhu_celcius,
       {round_half_even_sql("avg(kelembapan_persen)")} AS kelembapan_persen,
       {round_half_even_sql("coalesce(sum(curah_hujan_mm), 0)")} AS curah_hujan_mm,
       {round_half_even_sql("avg(kecepatan_angin_kmh)")} AS kecepatan_angin_kmh,
       first(kondisi_cuaca ORDER BY votes DESC, kondisi_cuaca) AS kondisi_cuaca,
       year(tanggal)::INTEGER AS tahun, month(tanggal)::INTEGER AS bulan,
       {season("month(tanggal)")} AS musim
FROM (SELECT *, count(kondisi_cuaca) OVER (PARTITION BY {_DAY_KEY}, kondisi_cuaca) AS votes
      FROM ({clean_readings_sql()}))
GROUP BY {_DAY_KEY}
"""

_TOP_LANDCOVER_CLASSES = f"""
SELECT landcover_class AS cover,
       row_number() OVER (ORDER BY count(*) DESC, landcover_class)::INTEGER AS class_rank,
       'lc_' || replace(replace(lower(landcover_class), ' ', '_'), '-', '_') AS lc_column
FROM ({CLEAN_ENVIRONMENT})
WHERE landcover_class IS NOT NULL
GROUP BY landcover_class
QUALIFY class_rank <= 5
"""

LANDCOVER_FLAGS = f"""
SELECT record_no, kept.class_rank, kept.lc_column,
       (landcover_class IS NOT DISTINCT FROM kept.cover)::INTEGER AS flag
FROM (SELECT *, unnest((SELECT list(kept) FROM ({_TOP_LANDCOVER_CLASSES}) kept)) AS kept
      FROM ({CLEAN_ENVIRONMENT}))
"""

FEATURES = f"""
SELECT records.*,
       coalesce({round_half_even_sql("lag(avg_rainfall, 1) OVER series")}, 0) AS hujan_lag1,
       coalesce({round_half_even_sql("lag(avg_rainfall, 3) OVER series")}, 0) AS hujan_lag3,
       coalesce({round_half_even_sql("lag(avg_rainfall, 7) OVER series")}, 0) AS hujan_lag7,
       coalesce({round_half_even_sql("avg(avg_rainfall) OVER (series ROWS 2 PRECEDING)")}, 0) AS rolling_avg_3,
       coalesce({round_half_even_sql("avg(avg_rainfall) OVER (series ROWS 6 PRECEDING)")}, 0) AS rolling_avg_7,
       coalesce({round_half_even_sql("avg(avg_rainfall) OVER (series ROWS 13 PRECEDING)")}, 0)
           AS rolling_avg_14,
       {round_half_even_sql("0.4e0 * avg_rainfall + 0.2e0 * soil_moisture + 0.15e0 * slope"
                " - 0.1e0 * elevation + 0.15e0 * abs(ndvi)")} AS risiko_index,
       CASE musim WHEN 'Kemarau' THEN 0 WHEN 'Hujan' THEN 2 ELSE 1 END AS musim_encoded,
       lc_column
FROM ({CLEAN_ENVIRONMENT}) records
LEFT JOIN ({_TOP_LANDCOVER_CLASSES}) ON cover = landcover_class
WINDOW series AS (PARTITION BY kabupaten, kecamatan
                  ORDER BY tahun NULLS LAST, bulan NULLS LAST, record_no)
"""
