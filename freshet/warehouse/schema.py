"""Warehouse table schemas: columns, types, defaults, string widths and keys."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from freshet.cleaning.environment import MEASURE_RANGES, TERRAIN_MEASURES
from freshet.cleaning.features import RAIN_FEATURES
from freshet.cleaning.incidents import IMPACT_COLUMNS

LOCATION_KEY = ("provinsi", "kabupaten", "kecamatan")
WEATHER_MEASURES = (
    "suhu_celcius",
    "kelembapan_persen",
    "curah_hujan_mm",
    "kecepatan_angin",
)
SCORE_COLUMNS = ("prediksi_rf", "prediksi_lstm", "skor_anomali")


@dataclass(frozen=True)
class Field:
    """A table column. ``default`` is a SQL expression; ``width`` is the max length in code points.

    A null in a ``required`` column fails the entire write, and no rows are stored.
    """

    name: str
    data_type: str
    default: str | None = None
    width: int | None = None
    required: bool = False

    def stored_from(self, source: str) -> str:
        """Return SQL to cast ``source``, null non-finite values, truncate and apply the default."""
        expr = f"CAST({source} AS {self.data_type})"
        if self.data_type == "double":
            expr = f"if(abs({expr}) < double('inf'), {expr}, NULL)"
        if self.width is not None:
            expr = f"left({expr}, {self.width})"
        if self.default is not None:
            expr = f"coalesce({expr}, {self.default})"
        if self.required:
            expr = f"coalesce({expr}, raise_error('the required column {self.name} is null'))"
        return f"{expr} AS {self.name}"


@dataclass(frozen=True)
class TableSpec:
    """A table with a bigint surrogate ``key``. Dimensions also have a ``natural_key``.

    Large tables are partitioned by the SQL expression ``partition`` and sorted by ``order``.
    """

    name: str
    key: str
    fields: tuple[Field, ...]
    natural_key: tuple[str, ...] = ()
    partition: str | None = None
    order: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The table schema as a DDL string."""
        return ", ".join(
            f"{field.name} {field.data_type}" for field in self._all_fields
        )

    @property
    def widths(self) -> dict[str, int]:
        """The maximum length of each string column that defines a width."""
        return {
            field.name: field.width for field in self.fields if field.width is not None
        }

    def conform(self, df: DataFrame) -> DataFrame:
        """Project ``df`` onto the table schema, filling missing columns with their defaults."""
        input_cols = set(df.columns)
        return df.selectExpr(
            *[
                f.stored_from(f.name if f.name in input_cols else "NULL")
                for f in self._all_fields
            ]
        )

    @property
    def _all_fields(self) -> tuple[Field, ...]:
        return (Field(self.key, "bigint", required=True), *self.fields)


def _make_fields(data_type: str, *names: str, **options) -> list[Field]:
    return [Field(name, data_type, **options) for name in names]


_SNAPSHOT = Field("snapshot", "string")
_LOADED_AT = Field("loaded_at", "timestamp_ntz", default="localtimestamp()")
_CREATED_AT = Field("created_at", "timestamp_ntz", default="localtimestamp()")

STG_INCIDENTS = TableSpec(
    "stg_incidents",
    key="id",
    fields=(
        Field("report_no", "bigint"),
        Field("tanggal", "date"),
        Field("kejadian", "string", width=50),
        Field("kabupaten", "string", width=150),
        Field("provinsi", "string", width=120),
        *_make_fields("int", *IMPACT_COLUMNS, default="0"),
        _SNAPSHOT,
        _LOADED_AT,
    ),
)

STG_ENVIRONMENT = TableSpec(
    "stg_environment",
    key="id",
    fields=(
        Field("record_no", "bigint"),
        *_make_fields("string", "kabupaten", "kecamatan", width=150),
        *_make_fields("double", "latitude", "longitude", *MEASURE_RANGES),
        Field("landcover_class", "string", width=60),
        *_make_fields("int", "tahun", "bulan"),
        Field("label_banjir", "boolean"),
        _SNAPSHOT,
        _LOADED_AT,
    ),
)

STG_WEATHER = TableSpec(
    "stg_weather",
    key="id",
    fields=(
        Field("provinsi", "string", width=120),
        *_make_fields(
            "string", "kota_kabupaten", "kecamatan", "kelurahan_desa", width=150
        ),
        *_make_fields("double", "latitude", "longitude"),
        Field("tanggal", "date"),
        *_make_fields("double", "suhu_celcius", "kelembapan_persen", "curah_hujan_mm"),
        Field("kecepatan_angin_kmh", "double"),
        Field("kondisi_cuaca", "string", width=60),
        Field("label_banjir", "boolean"),
        _SNAPSHOT,
        _LOADED_AT,
    ),
)

DIM_DATE = TableSpec(
    "dim_date",
    key="id_waktu",
    natural_key=("tanggal",),
    fields=(
        Field("tanggal", "date", required=True),
        *_make_fields("int", "hari", "bulan", "tahun", "kuartal"),
        *_make_fields("string", "nama_bulan", "nama_hari", "musim"),
        *_make_fields("int", "semester", "minggu_ke"),
        Field("is_libur", "boolean", default="false"),
        _CREATED_AT,
    ),
)

DIM_LOCATION = TableSpec(
    "dim_location",
    key="id_lokasi",
    natural_key=LOCATION_KEY,
    fields=(
        Field("provinsi", "string", required=True),
        *_make_fields("string", "kabupaten", "kecamatan"),
        *_make_fields("double", "latitude", "longitude"),
        Field("pulau", "string", default="'Lainnya'"),
        Field("zona_risiko", "string", default="'Sedang'"),
        _CREATED_AT,
    ),
)

DIM_WEATHER = TableSpec(
    "dim_weather",
    key="id_cuaca",
    natural_key=("tanggal", "id_lokasi"),
    # Facts only reference the first day of each month, so that day gets its own partition.
    partition="(year(tanggal) * 100 + month(tanggal)) * 100 + least(day(tanggal), 2)",
    order=("tanggal",),
    fields=(
        Field("tanggal", "date", required=True),
        Field("id_lokasi", "bigint"),
        *_make_fields("double", *WEATHER_MEASURES),
        Field("kondisi_cuaca", "string"),
        _CREATED_AT,
    ),
)

DIM_ENVIRONMENT = TableSpec(
    "dim_environment",
    key="id_lingkungan",
    natural_key=("id_lokasi",),
    fields=(
        Field("id_lokasi", "bigint"),
        Field("profile_kecamatan", "string"),
        *_make_fields("double", *TERRAIN_MEASURES),
        Field("landcover_class", "string"),
        _CREATED_AT,
    ),
)

FACT_FLOOD = TableSpec(
    "fact_flood",
    key="id_fakta",
    partition="id_waktu div 10000",
    order=("id_waktu",),
    fields=(
        Field("record_no", "bigint"),
        *_make_fields("bigint", "id_waktu", "id_lokasi", required=True),
        *_make_fields("bigint", "id_cuaca", "id_lingkungan"),
        *_make_fields("double", "curah_hujan_mm", "avg_rainfall", "max_rainfall"),
        *_make_fields("double", "suhu_celcius", "kelembapan_persen", "kecepatan_angin"),
        Field("kondisi_cuaca", "string", default="'Normal/Tidak Diketahui'"),
        *_make_fields("double", *RAIN_FEATURES, *TERRAIN_MEASURES),
        Field("landcover_class", "string"),
        Field("terjadi_banjir", "boolean", default="false"),
        *_make_fields("bigint", *IMPACT_COLUMNS, default="0"),
        Field("status_risiko", "string", default="'rendah'"),
        Field("label_banjir", "boolean", default="false"),
        Field("prediksi_rf", "string"),
        *_make_fields("double", "prediksi_lstm", "skor_anomali"),
        Field("is_anomali", "boolean", default="false"),
        *_make_fields(
            "struct<scored_at: timestamp_ntz, delivery_id: bigint>",
            *[f"{score}_origin" for score in SCORE_COLUMNS],
        ),
        Field("sumber_data", "string", default="'incidents+environment+weather'"),
        _SNAPSHOT,
        _CREATED_AT,
        Field("updated_at", "timestamp_ntz", default="localtimestamp()"),
    ),
)

STAGING_TABLES = (STG_INCIDENTS, STG_ENVIRONMENT, STG_WEATHER)
STAR_SCHEMA_TABLES = (DIM_DATE, DIM_LOCATION, DIM_WEATHER, DIM_ENVIRONMENT, FACT_FLOOD)
TABLES = (*STAGING_TABLES, *STAR_SCHEMA_TABLES)

# Foreign keys as (child, parent). The child column has the same name as the parent's key.
FOREIGN_KEYS = (
    (FACT_FLOOD, DIM_DATE),
    (FACT_FLOOD, DIM_LOCATION),
    (FACT_FLOOD, DIM_WEATHER),
    (FACT_FLOOD, DIM_ENVIRONMENT),
    (DIM_WEATHER, DIM_LOCATION),
    (DIM_ENVIRONMENT, DIM_LOCATION),
)
