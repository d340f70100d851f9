"""Edge-case tests for column functions. The malformed values are synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from functools import partial
from itertools import groupby

import numpy as np
import pytest

from freshet.functions import dates, levels, numbers, text
from tests.support import evaluate_column_function, create_df, collect_tuples

NAN, INF = math.nan, math.inf


def assert_column_results(spark, function, data_type, cases):
    values, expected = zip(*cases)
    assert evaluate_column_function(spark, function, values, data_type) == list(
        expected
    )


def test_standard_name_capitalizes_after_any_non_letter(spark):
    cases = {
        "ma'ruve d.k. 2b": "Ma'Ruve D.K. 2B",
        "BUILT-UP": "Built-Up",
        "\xa0 élan  VITAL\t": "Élan  Vital",
        "Sudah Benar\n": "Sudah Benar",
        "ⅳ koto": "ⅳ Koto",
        "nanas": "Nanas",
    }
    null_cases = dict.fromkeys([None, "", " \t", "Nan", " NONE "])
    assert_column_results(
        spark, text.standard_name, "string", (cases | null_cases).items()
    )


def test_standard_name_matches_reference_on_all_code_paths_and_is_idempotent(spark):
    def standardize_in_python(name):
        runs = ["".join(run) for _, run in groupby(name.strip(), str.isalpha)]
        title_cased = "".join(
            run.capitalize() if run.isalpha() else run for run in runs
        )
        return None if title_cased in ("", "Nan", "None") else title_cased

    rng = random.Random(1)
    tokens = [*"aaNn Z.'-2é\t\xa0_$Ⅳⅳ", "Nan", "Kota", "one"]
    names = ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(3000)]
    standardized = evaluate_column_function(spark, text.standard_name, names, "string")
    assert standardized == [standardize_in_python(name) for name in names]
    assert (
        evaluate_column_function(spark, text.standard_name, standardized, "string")
        == standardized
    )


def test_standard_name_handles_very_long_text(spark):
    assert_column_results(
        spark,
        text.standard_name,
        "string",
        [("Ab " * 50_000 + "c-d", "Ab " * 50_000 + "C-D")],
    )


def test_mentions_flood_is_case_insensitive(spark):
    cases = {"Longsor akibat BANJIR": True, "Gempa": False, None: False}
    assert_column_results(spark, text.mentions_flood, "string", cases.items())


def test_clip_preserves_missing_values(spark):
    two_sided_cases = [
        (None, None),
        (NAN, None),
        (-INF, 10),
        (9.0, 10),
        (20.0, 20),
        (INF, 50),
    ]
    one_sided_cases = [(NAN, None), (-INF, 0), (1e300, 1e300), (INF, None)]
    assert_column_results(
        spark, partial(numbers.clip, low=10, high=50), "double", two_sided_cases
    )
    assert_column_results(
        spark, partial(numbers.clip, low=0), "double", one_sided_cases
    )


def test_rounding_matches_numpy_and_does_not_overflow(spark):
    values = np.arange(-2000, 2000) / 16 / 25
    cases = [
        *zip(values.tolist(), values.round(3).tolist()),
        (1e308, 1e308),
        (None, None),
    ]
    assert_column_results(
        spark, partial(numbers.round_half_even, decimals=3), "double", cases
    )


def test_parse_count_accepts_decimal_numbers_and_defaults_to_zero(spark):
    valid = {" 4 ": 4, "3.7": 3, "1e2": 100, "+5.": 5, "2147483647": 2147483647}
    invalid = [
        None,
        "",
        "-",
        "nan",
        "Infinity",
        "-1",
        "1,250",
        "12 KK",
        "5d",
        "2147483648",
    ]
    assert_column_results(
        spark,
        numbers.parse_count,
        "string",
        (valid | dict.fromkeys(invalid, 0)).items(),
    )


def test_parse_day_first_requires_valid_day_first_dates(spark):
    valid = {"3/4/2021": date(2021, 4, 3), " 29/02/2024 ": date(2024, 2, 29)}
    invalid = [
        None,
        "29/02/2023",
        "2021-04-03",
        "3/4/21",
        "3/13/2021",
        "1/1/0000",
        "3/4/2021x",
    ]
    assert_column_results(
        spark, dates.parse_day_first, "string", (valid | dict.fromkeys(invalid)).items()
    )


def test_parse_local_time_requires_valid_timestamps_in_exact_format(spark):
    valid = {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)}
    invalid = [
        "2024-01-01 24:00:00",
        "2024-01-01",
        "2024-1-1 03:00:00",
        " 2024-01-01 03:00:00",
    ]
    assert_column_results(
        spark,
        dates.parse_local_time,
        "string",
        (valid | dict.fromkeys(invalid)).items(),
    )


def test_first_of_month_is_null_for_invalid_year_or_month(spark):
    df = create_df(
        spark, [(2020, 2), (2020, 13), (2020, 0), (None, 1), (1677, 1)], "y int, m int"
    )
    actual = collect_tuples(df.select(dates.first_of_month(df.y, df.m)))
    assert actual == [(date(2020, 2, 1),), *[(None,)] * 4]


def test_months_map_to_season_codes(spark):
    codes = dict(
        zip([*range(1, 13), 13, None], [2, 2, 2, 1, 0, 0, 0, 0, 0, 1, 2, 2, 1, 1])
    )
    assert_column_results(
        spark,
        lambda month: dates.season_code(dates.season(month)),
        "int",
        codes.items(),
    )


def test_monday_week_matches_strftime_at_year_boundaries(spark):
    days = [
        date(year, 1, 1) + timedelta(offset)
        for year in range(2018, 2030)
        for offset in range(-8, 8)
    ]
    assert_column_results(
        spark,
        dates.monday_week,
        "date",
        [(day, int(day.strftime("%W"))) for day in days],
    )


@pytest.mark.parametrize(
    "function, cases",
    [
        (
            levels.risk_level,
            {20.0: "rendah", 20.01: "sedang", 50.0: "sedang", 100.0: "tinggi"},
        ),
        (levels.risk_level, {100.01: "kritis", None: "kritis"}),
        (
            levels.alert_level,
            {0.3: "Normal", 0.30001: "Waspada", 0.5: "Waspada", 0.75: "Siaga"},
        ),
        (
            levels.alert_level,
            {1.01: "Awas", 1.02: None, 0.0: None, NAN: None, None: None},
        ),
    ],
)
def test_level_upper_bounds_are_inclusive(spark, function, cases):
    assert_column_results(spark, function, "double", cases.items())
