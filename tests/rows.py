"""Factories for synthetic source rows, with realistic defaults that tests can override."""

from datetime import datetime


def report(report_no: int, **overrides) -> dict:
    """Build a flood report row."""
    defaults = {
        "tanggal_kejadian": "5/1/2024",
        "kejadian": "Banjir",
        "kabupaten": "Hulu",
        "provinsi": "Barat",
    }
    return {"report_no": report_no, **defaults, **overrides}


def record(record_no: int, **overrides) -> dict:
    """Build a complete monthly environment record."""
    defaults = {
        "name_2": "Hulu",
        "name_3": "Satu",
        "avg_rainfall": 30.0,
        "max_rainfall": 80.0,
        "avg_temperature": 27.0,
        "elevation": 10.0,
        "landcover_class": "Cropland",
        "ndvi": -0.5,
        "slope": 2.0,
        "soil_moisture": 40.0,
        "tahun": 2024,
        "bulan": 1,
        "banjir": 0,
    }
    return {"record_no": record_no, **defaults, **overrides}


def reading(event_time: str = "2024-01-01 03:00:00", **overrides) -> dict:
    """Build a weather reading whose arrival time defaults to its event time."""
    defaults = {
        "provinsi": "Barat",
        "kota_kabupaten": "Hulu",
        "kelurahan_desa": "Desa",
        "latitude": 1.0,
        "longitude": 100.0,
        "suhu_celcius": 25.0,
        "curah_hujan_mm": 1.0,
        "label_banjir": 0,
    }
    return {
        "received_at": datetime.fromisoformat(event_time),
        "waktu_lokal": event_time,
        **defaults,
        **overrides,
    }


def delivery(delivery_id: int, record_no: int | None, day: int, **scores) -> dict:
    """Build a score delivery row for a record scored on the given day of January 2025."""
    scored_at = datetime(2025, 1, day)
    return {
        "delivery_id": delivery_id,
        "record_no": record_no,
        "scored_at": scored_at,
        **scores,
    }
