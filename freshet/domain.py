"""Domain constants and thresholds shared by all jobs. Labels are Indonesian to match the data."""

# Risk levels in ascending order, and the maximum rainfall (mm) for each level except the last.
RISK_LEVELS = ("rendah", "sedang", "tinggi", "kritis")
RISK_RAIN_LIMITS = {"rendah": 20, "sedang": 50, "tinggi": 100}
CRITICAL = "kritis"
EMERGENCY_LEVELS = ("tinggi", "kritis")

# Alert levels in ascending order, each with its upper bound on flood probability.
ALERT_SCORE_LIMITS = {"Normal": 0.3, "Waspada": 0.5, "Siaga": 0.75, "Awas": 1.01}
ALARM_THRESHOLD = 0.5

# Display name for each flood label.
FLOOD_STATUS = {False: "Tidak Banjir", True: "Banjir"}

# Rainy, dry and transition seasons, and their numeric encoding for the models.
SEASON_MONTHS = {"Hujan": (11, 12, 1, 2, 3), "Kemarau": (5, 6, 7, 8, 9)}
TRANSITION_SEASON = "Peralihan"
SEASON_CODES = {"Kemarau": 0, "Peralihan": 1, "Hujan": 2}

# Month and weekday names, starting with January and Monday.
MONTH_NAMES = (
    "Januari",
    "Februari",
    "Maret",
    "April",
    "Mei",
    "Juni",
    "Juli",
    "Agustus",
    "September",
    "Oktober",
    "November",
    "Desember",
)
DAY_NAMES = ("Senin", "Selasa", "Rabu", "Kamis", "Jumat", "Sabtu", "Minggu")

# Default random seed for splits, sampling and models.
SEED = 42
