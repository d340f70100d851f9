"""Strict date parsing that returns null for invalid input, and calendar attributes."""

from datetime import datetime
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from freshet.domain import (
    DAY_NAMES,
    MONTH_NAMES,
    SEASON_CODES,
    SEASON_MONTHS,
    TRANSITION_SEASON,
)

_DAY_FIRST_DATE_PATTERN = r"(?U:\A\s*+)(\d\d?)/(\d\d?)/((?!0000)\d{4})(?U:\s*+\z)"
_LOCAL_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

# Years outside this range are data entry errors and would overflow a pandas timestamp.
_FIRST_YEAR, _LAST_YEAR = 1678, 2261


def parse_day_first(text: Column) -> Column:
    """Parse a ``d/M/yyyy`` date, returning null for other formats and invalid dates."""
    iso = F.regexp_replace(text, _DAY_FIRST_DATE_PATTERN, "$3-$2-$1")
    return F.when(text.rlike(_DAY_FIRST_DATE_PATTERN), iso.try_cast("date"))


def parse_local_time(text: Column) -> Column:
    """Parse exactly ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``, returning null otherwise."""
    return F.when(text.rlike(_LOCAL_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def first_of_month(year: Column, month: Column) -> Column:
    """Return the first day of the month, or null if the year or month is out of range."""
    is_valid = year.between(_FIRST_YEAR, _LAST_YEAR) & month.between(1, 12)
    return F.make_date(F.when(is_valid, year), F.when(is_valid, month), F.lit(1))


def season(month: Column) -> Column:
    """Map a month number to the rainy or dry season. Other values and null map to transition."""
    branches = [
        F.when(month.isin(*months), name) for name, months in SEASON_MONTHS.items()
    ]
    return F.coalesce(*branches, F.lit(TRANSITION_SEASON))


def season_code(season_name: Column) -> Column:
    """Encode a season as an ordinal from dry to rainy. Unknown names get the transition code."""
    branches = [
        F.when(season_name == name, code) for name, code in SEASON_CODES.items()
    ]
    return F.coalesce(*branches, F.lit(SEASON_CODES[TRANSITION_SEASON]))


@cache
def year_month_season(date: str) -> dict[str, Column]:
    """Derive ``tahun`` (year), ``bulan`` (month) and ``musim`` (season) from a date column."""
    return {
        "tahun": F.year(date),
        "bulan": F.month(date),
        "musim": season(F.month(date)),
    }


def month_name(date: Column) -> Column:
    """Return the Indonesian month name for a date."""
    return F.element_at(F.lit(list(MONTH_NAMES)), F.month(date))


def day_name(date: Column) -> Column:
    """Return the Indonesian weekday name for a date."""
    return F.element_at(F.lit(list(DAY_NAMES)), F.weekday(date) + 1)


def monday_week(date: Column) -> Column:
    """Return the Monday-based week of year. Unlike ISO, days before the first Monday are week 0."""
    return F.floor((F.dayofyear(date) + 6 - F.weekday(date)) / 7).cast("int")


def local_time(timestamp: datetime | None = None) -> Column:
    """Return ``timestamp`` as a ``timestamp_ntz`` column, defaulting to the query execution time."""
    return (
        F.localtimestamp()
        if timestamp is None
        else F.lit(str(timestamp)).cast("timestamp_ntz")
    )
