"""Partial aggregates that reports join and roll up instead of individual monthly records."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.functions.columns import alias_columns
from freshet.warehouse.dimensions import select_district_locations

_MEAN_COLUMNS = ("avg_rainfall", "elevation")


def subtotals(records: DataFrame, *group_cols: str) -> DataFrame:
    """Compute each group's record count and the sums and counts :func:`overall_mean` needs."""
    aggregates = {"records": F.count("*")}
    for name in _MEAN_COLUMNS:
        aggregates |= {f"{name}_sum": F.sum(name), f"{name}_values": F.count(name)}
    return records.groupBy(*group_cols).agg(*alias_columns(aggregates))


def overall_mean(measure: str) -> Column:
    """Return an aggregate that rolls up :func:`subtotals` into a measure's record-level mean."""
    return F.try_divide(F.sum(f"{measure}_sum"), F.sum(f"{measure}_values"))


def rain_totals() -> list[Column]:
    """Return the ``records`` and ``mean_rain`` aggregate expressions over :func:`subtotals`."""
    return alias_columns(
        {"records": F.sum("records"), "mean_rain": overall_mean("avg_rainfall")}
    )


@dataclass(frozen=True)
class Facts:
    """Fact table inputs: cleaned ``records`` with a non-null date and a district in ``places``.

    Lets reports that need neither surrogate keys nor weather run without a persisted warehouse.
    """

    records: DataFrame
    places: DataFrame

    def per_district(self, *group_cols: str) -> DataFrame:
        """Compute :func:`subtotals` by district and ``group_cols``, then join in ``provinsi``.

        Pre-aggregating shrinks the join input and prevents any district from becoming a hot key.
        """
        dated_records = self.records.where(F.col("tanggal").isNotNull())
        provinces = select_district_locations(self.places).select(
            "kabupaten", "provinsi"
        )
        return subtotals(dated_records, "kabupaten", *group_cols).join(
            provinces, "kabupaten"
        )
