"""Explicit schemas for all input tables. Schema inference is never used."""

SCHEMAS = {
    "incident_reports": """
        report_no bigint, tanggal_kejadian string, kejadian string, kabupaten string,
        provinsi string, meninggal string, hilang string, terluka string, rumah_rusak string,
        rumah_terendam string, fasum_rusak string, penyebab string, kronologi string
    """,
    "incident_sheets": "sheet_id bigint, line_no bigint, cells array<string>",
    "environment_monthly": """
        record_no bigint, name_2 string, name_3 string, name_3_clean string, map_image string,
        lat double, lon double, avg_rainfall double, max_rainfall double, avg_temperature double,
        elevation double, landcover_class string, ndvi double, slope double, soil_moisture double,
        tahun int, bulan int, banjir int
    """,
    "weather_readings": """
        received_at timestamp_ntz, provinsi string, kota_kabupaten string, kecamatan string,
        kelurahan_desa string, latitude double, longitude double, waktu_lokal string,
        suhu_celcius double, kelembapan_persen double, curah_hujan_mm double, kondisi_cuaca string,
        kecepatan_angin_kmh double, label_banjir int, kategori_wilayah string
    """,
    "province_islands": "provinsi string, pulau string",
    "location_register": """
        id_lokasi bigint, provinsi string, kabupaten string, kecamatan string,
        latitude decimal(10,7), longitude decimal(10,7), zona_risiko string,
        created_at timestamp_ntz
    """,
    "score_deliveries": """
        delivery_id bigint, record_no bigint, scored_at timestamp_ntz, prediksi_rf string,
        prediksi_lstm double, skor_anomali double
    """,
    "holdout_scores": "case_id bigint, model_name string, fold int, label_banjir int, score double",
    "holdout_classes": """
        case_id bigint, model_name string, fold int, actual string, predicted string
    """,
    "model_meta_files": """
        file_id bigint, model_kind string, saved_at timestamp_ntz, meta_json string
    """,
}
