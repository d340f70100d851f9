"""Standard fact summaries, equivalent to the same queries run on the analysis view."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.functions.numbers import round_half_even
from freshet.operators.picking import rank_top_n
from freshet.reports.subtotals import Facts, overall_mean
from freshet.warehouse.facts import DISTRICT_MONTH, impacts_by_month


def most_affected_provinces(
    incidents: DataFrame, facts: Facts, top_n: int = 10
) -> DataFrame:
    """Return the top provinces by record count in flooded district-months.

    As in the view, ``korban`` counts a district's monthly deaths once for each of its records.
    """
    totals = (
        facts.per_district("tahun", "bulan")
        .join(impacts_by_month(incidents), list(DISTRICT_MONTH))
        .groupBy("provinsi")
        .agg(
            F.sum("records").alias("total"),
            F.sum(F.col("records") * F.col("korban_meninggal")).alias("korban"),
        )
    )
    ranking = rank_top_n(totals, "total", "provinsi", top_n)
    return ranking.select("provinsi", "rank_no", "total", "korban")


def means_by_flood_label(facts: Facts) -> DataFrame:
    """Compute mean rainfall and elevation by flood label."""
    by_label = facts.per_district("label_banjir").groupBy("label_banjir")
    return by_label.agg(
        round_half_even(overall_mean("avg_rainfall"), 2).alias("avg_hujan"),
        round_half_even(overall_mean("elevation"), 2).alias("avg_elevasi"),
    )


def counts_by_season_and_risk(facts: Facts) -> DataFrame:
    """Count records for each observed combination of season and risk level."""
    keys = ("musim", "status_risiko")
    return facts.per_district(*keys).groupBy(*keys).agg(F.sum("records").alias("total"))
