"""Small input tables of edge-case rows. All names and corrupted values are synthetic."""

import json
import math
import random
from datetime import datetime, timedelta
from decimal import Decimal

from freshet.domain import RISK_LEVELS
from freshet.sources.sheets import SHEET_HEADERS

_MISSING_NAMES = [None, "", " \t", "nan", "NONE\xa0"]
_PROVINCES = ["D.K. Jelvara", "Tarumbe Barat", "Élora-Timur", "Zuwa"]
_DISTRICTS = [
    "Kota Jelvara Raya",
    "Ma'Ruve 2B",
    'Dua, "Tiga"',
    "Hulu\nHilir",
    "Ångso",
    "Panjang" * 30,
]
_SUBDISTRICTS = ["Satu", "Dua  Dua", "Ⅳ Koto", "Wéda"]
_LAND_COVERS = [
    "Built-up",
    "Built up",
    "Tree cover",
    "Cropland",
    "Unknown",
    "Column",
    "Rawa " * 20,
]
_EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, -9999.0, -0.0, 6200.0]
_COUNTS = [
    "0",
    "3",
    " 4 ",
    "3.7",
    "+5.",
    ".5",
    "1e2",
    "-1",
    "-",
    "nan",
    "1,250",
    "12 KK",
    "5d",
    "",
]
_HUGE_COUNTS = ["2147483647", "2147483648", "1e400", None]
_BAD_DATES = [
    None,
    "",
    "31/02/2021",
    "2021-03-04",
    "1/13/2021",
    "1/1/21",
    "1/1/2021 08:00",
]
_BAD_TIMES = [
    None,
    "-",
    "2024-02-30 06:00:00",
    "2024-01-01 27:00:00",
    "2024-01-01T03:00:00",
]
_EDGE_CASE_SCORES = [None, math.nan, -1.0, 0.0, 0.3, 0.5, 0.75, 1.0, 1.005, 1.7]
_START = datetime(2023, 12, 31)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate rows for every input table. Measurements are multiples of 1/8 to keep sums exact."""
    generator = _RowGenerator(seed)
    readings = [generator.reading() for _ in range(500)]
    deliveries = [generator.delivery(delivery_id) for delivery_id in range(300)]
    return {
        "incident_reports": [
            generator.report(n) for n in generator.sample(range(9000), 300)
        ],
        "incident_sheets": [
            row for sheet_id in range(6) for row in generator.sheet(sheet_id)
        ],
        "environment_monthly": [
            generator.record(n) for n in generator.sample(range(600), 450)
        ],
        "weather_readings": readings + readings[:60],
        "province_islands": [
            ("D.K. Jelvara", "Tarumbe"),
            ("ZUWA", "Zuwa"),
            ("Lain", "Lain"),
        ],
        "location_register": [generator.location(3 * n) for n in range(25)],
        "score_deliveries": deliveries + deliveries[:20],
        "holdout_scores": [generator.scored_case(n % 200) for n in range(400)],
        "holdout_classes": [generator.classified_case(n % 100) for n in range(200)],
        "model_meta_files": [
            (
                file_id,
                generator.choice(["forest", "booster", "Forest"]),
                generator.day(2),
                text,
            )
            for file_id, text in enumerate(_METRIC_FILES)
        ],
    }


_METRIC_FILES = [
    json.dumps(
        {"fitur_cols": ["a", "b"], "accuracy": 0.75, "f1_weighted": 1, "f1": 0.5},
        indent=2,
    ),
    '{"accuracy": "0.9", "f1": null, "auc": 1e-3, "Auc_Roc": 0.5, "fitur_cols": "a"}',
    ' {"nested": {"accuracy": 0.1}, "cv_mean": -0.25, "auc": true, "fitur_cols": []}\n',
    '{"accuracy": 0.6304702118605318, "cv_auc_mean": [0.5], "fitur_cols": [1, null, {}]}',
    '{"accuracy": 0.5, "f1_we',
    '{"accuracy": 0.5} and more',
    '{"accuracy": 0.5}, {"f1": 0.5}',
    '{"accuracy": 0.5}]',
    "{'accuracy': 0.5}",
    '[{"accuracy": 0.5}]',
    "{}",
    "null",
    "",
    None,
]


class _RowGenerator(random.Random):
    def rarely(
        self, edge_cases: list, default: object, probability: float = 0.1
    ) -> object:
        return self.choice(edge_cases) if self.random() < probability else default

    def name(self, names: list[str]) -> str | None:
        formatter = self.choice([str, str, str.upper, " {}\t".format, "{} \xa0".format])
        return self.rarely(
            _MISSING_NAMES, formatter(self.choice(names)), 0.1 * (len(names) > 1)
        )

    def number(self, low: int, high: int) -> float | None:
        return self.rarely(
            _EDGE_CASE_NUMBERS, self.randint(8 * low, 8 * high) / 8, 0.06
        )

    def day(self, n_days: int) -> datetime:
        return _START + timedelta(days=self.randrange(n_days))

    def spread(self) -> int | None:
        """Return how many candidate names to sample from: 1 for the hot key, or None for all."""
        return 1 if self.random() < 1 / 3 else None

    def report(self, report_no: int) -> dict:
        name_limit = self.spread()
        date = f"{self.randint(1, 3)}/{self.randint(1, 3):02d}/{self.choice([2020, 2021, 2024])}"
        impact_columns = list(SHEET_HEADERS)[4:]
        return {
            "report_no": report_no,
            "tanggal_kejadian": self.rarely([*_BAD_DATES, " 29/2/2024 "], date),
            "kejadian": self.name(
                ["Banjir", "banjir bandang", "Longsor", "Banjir" + "!" * 60]
            ),
            "kabupaten": self.name(_DISTRICTS[:-2][:name_limit]),
            "provinsi": self.name(_PROVINCES[:name_limit]),
            "kronologi": 'air naik,\r\n"cepat" \\',
            **{
                column: self.rarely(_HUGE_COUNTS, self.choice(_COUNTS))
                for column in impact_columns
            },
        }

    def sheet(self, sheet_id: int) -> list[tuple]:
        columns = self.sample(list(SHEET_HEADERS), len(SHEET_HEADERS))
        columns.remove("kejadian" if sheet_id == 3 else "hilang")
        rows = [
            ["Rekap"],
            [*[SHEET_HEADERS[name] for name in columns], "Provinsi", None],
        ]
        for _ in range(8 * sheet_id):
            report = self.report(0)
            cells = [*[report[name] for name in columns], "Kedua"]
            rows.append(self.rarely([[], cells[:3]], cells))
        return [(sheet_id, 5 + 2 * index, cells) for index, cells in enumerate(rows)]

    def record(self, record_no: int) -> dict:
        name_limit = self.spread()
        return {
            "record_no": record_no,
            "name_2": self.name([*_DISTRICTS, "Terpencil"][:name_limit]),
            "name_3": self.name(_SUBDISTRICTS[:2][:name_limit]),
            "lat": self.number(-9, 5),
            "lon": self.number(95, 140),
            "avg_rainfall": self.rarely([20.0, 50.0, 100.0, None], self.number(0, 130)),
            "max_rainfall": self.number(0, 300),
            "avg_temperature": self.number(5, 55),
            "elevation": self.number(-5, 900),
            "landcover_class": self.name(_LAND_COVERS),
            "ndvi": self.number(-1, 1),
            "slope": self.rarely([None], 2.5),
            "soil_moisture": self.number(0, 100),
            "tahun": self.rarely(
                [None, 1600, 2262], self.choice([2020, 2021, 2024]), 0.05
            ),
            "bulan": self.rarely([None, 0, 13], self.choice([1, 1, 2, 4, 7]), 0.05),
            "banjir": self.choice([0, 0, 1, 2, None]),
        }

    def reading(self) -> dict:
        name_limit = self.spread()
        event_time = self.day(name_limit or 3) + timedelta(hours=3 * self.randrange(8))
        delay_minutes = self.rarely(
            [24 * 60, 24 * 60 + 1, 40 * 24 * 60], 5 * self.randrange(12)
        )
        return {
            "received_at": event_time + timedelta(minutes=delay_minutes),
            "provinsi": self.name(_PROVINCES[:name_limit]),
            "kota_kabupaten": self.name(_DISTRICTS[:name_limit]),
            "kecamatan": self.name(_SUBDISTRICTS[:name_limit]),
            "kelurahan_desa": self.name(["Zeta", "Éta"][:name_limit]),
            "latitude": self.rarely([None, math.nan, math.inf, -0.0001, 1.5004], 1.5),
            "longitude": self.rarely([None, -math.inf, 99.25], 100.0),
            "waktu_lokal": self.rarely(_BAD_TIMES, str(event_time), 0.05),
            "suhu_celcius": self.number(5, 55),
            "kelembapan_persen": self.number(60, 105),
            "curah_hujan_mm": self.number(0, 2 if name_limit else 70),
            "kondisi_cuaca": self.choice(
                ["Terik", "terik", "Gerimis ", "Ő" * 70, None]
            ),
            "kecepatan_angin_kmh": self.number(-2, 30),
            "label_banjir": self.rarely([None, 2], self.choice([0, 0, 1])),
            "kategori_wilayah": self.choice(["hulu", "hilir"]),
        }

    def location(self, location_id: int) -> dict:
        return {
            "id_lokasi": location_id,
            "provinsi": self.choice([*_PROVINCES[:3], "TARUMBE BARAT", "nan"]),
            "kabupaten": self.choice([None, *_DISTRICTS[:2], "KOTA JELVARA RAYA "]),
            "kecamatan": self.choice([None, None, "satu"]),
            "latitude": self.choice([None, Decimal("-8.3331234")]),
            "zona_risiko": self.choice([None, "Tinggi"]),
        }

    def score(self) -> float | None:
        return self.rarely(_EDGE_CASE_SCORES, self.random(), 0.3)

    def level(self) -> str | None:
        return self.rarely(
            [None, "Rendah", " tinggi", "lain"], self.choice(RISK_LEVELS)
        )

    def delivery(self, delivery_id: int) -> tuple:
        record_no = self.rarely([None], 11 if self.spread() else self.randrange(650))
        return (
            delivery_id,
            record_no,
            self.day(3),
            self.level(),
            self.score(),
            self.score(),
        )

    def scored_case(self, case_id: int) -> tuple:
        model = self.choice(["keen", "keen", "keen", "coarse", "dry"])
        label = 0 if model == "dry" else self.rarely([None, 2], self.randrange(2))
        score = self.choice([0.25, 0.5]) if model == "coarse" else self.score()
        return case_id, model, self.rarely([None], self.randrange(3)), label, score

    def classified_case(self, case_id: int) -> tuple:
        model = self.choice(["keen", "timid"])
        predicted = "rendah" if model == "timid" else self.level()
        return (
            case_id,
            model,
            self.rarely([None], self.randrange(3)),
            self.level(),
            predicted,
        )
