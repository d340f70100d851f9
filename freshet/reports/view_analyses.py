"""Standard fact summaries, queried from a persisted warehouse's analysis view."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.functions.numbers import round_half_even
from freshet.operators.combine import union_all
from freshet.operators.picking import rank_top_n


def top_provinces(view: DataFrame, shown: int = 10) -> DataFrame:
    """Return the top provinces by fact row count in flooded district-months, with death totals."""
    totals = (
        view.where("terjadi_banjir")
        .groupBy("provinsi")
        .agg(F.count("*").alias("total"), F.sum("korban_meninggal").alias("korban"))
    )
    ranking = rank_top_n(totals, "total", "provinsi", shown)
    return ranking.select("provinsi", "rank_no", "total", "korban")


def rain_by_label(view: DataFrame) -> DataFrame:
    """Compute mean rainfall and elevation by flood label."""
    return view.groupBy("label_banjir").agg(
        round_half_even(F.avg("avg_rainfall"), 2).alias("avg_hujan"),
        round_half_even(F.avg("elevation"), 2).alias("avg_elevasi"),
    )


def season_risk(view: DataFrame) -> DataFrame:
    """Count fact rows for each observed combination of season and risk level."""
    return view.groupBy("musim", "status_risiko").agg(F.count("*").alias("total"))


ANALYSES = {
    "view_top_provinces": top_provinces,
    "view_rain_by_label": rain_by_label,
    "view_season_risk": season_risk,
}


def all_analyses(view: DataFrame) -> DataFrame:
    """Union all analyses, tagged by name in ``report``, filling missing columns with null."""
    combined = union_all(
        analysis(view).withColumn("report", F.lit(name))
        for name, analysis in ANALYSES.items()
    )
    group_cols = ("report", "provinsi", "label_banjir", "musim", "status_risiko")
    return combined.select(*group_cols, *combined.drop(*group_cols).columns)
