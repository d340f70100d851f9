"""KPIs and province rankings for the dashboard's global filters."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freshet.domain import CRITICAL
from freshet.functions.columns import alias_columns
from freshet.functions.levels import risk_level
from freshet.operators.combine import constant_rows, union_all
from freshet.reports.filters import GlobalFilter
from freshet.reports.subtotals import Facts, overall_mean
from freshet.sources.workspace import materialize

_HEADLINE_IMPACTS = ("korban_meninggal", "rumah_terendam")


def key_figures(
    incidents: DataFrame, facts: Facts, filters: Mapping[str, GlobalFilter]
) -> DataFrame:
    """Compute the five KPIs for each named filter in a single pass over the events and facts."""
    matching_filters = F.array(
        *[F.when(spec.passes(), name) for name, spec in filters.items()]
    )
    filter_name = F.explode(matching_filters).alias("filter_name")
    events = incidents.select(filter_name, "report_no", "provinsi", *_HEADLINE_IMPACTS)
    levels = facts.per_district("tahun", "status_risiko")
    critical = levels.where(F.col("status_risiko") == CRITICAL).select(
        filter_name, "kabupaten"
    )
    all_filters = constant_rows(
        incidents.sparkSession, [(name,) for name in filters], "filter_name string"
    )
    kpis = {
        "flood_events": F.count("report_no"),
        **{impact: F.zeroifnull(F.sum(impact)) for impact in _HEADLINE_IMPACTS},
        "provinces": F.count_distinct("provinsi"),
        "critical_districts": F.count_distinct("kabupaten"),
    }
    matched = union_all([all_filters, events, critical]).where(
        F.col("filter_name").isNotNull()
    )
    return matched.groupBy("filter_name").agg(*alias_columns(kpis))


def headline(
    incidents: DataFrame, facts: Facts, global_filter: GlobalFilter
) -> DataFrame:
    """Return the KPIs and warning badge (mean rainfall and its risk level) for one filter."""
    filtered = facts.per_district("tahun").where(global_filter.passes())
    mean_rain = F.col("mean_rain")
    return (
        key_figures(incidents, facts, {"choice": global_filter})
        .drop("filter_name")
        .withColumn("mean_rain", filtered.agg(overall_mean("avg_rainfall")).scalar())
        .withColumn(
            "status_risiko", F.when(mean_rain.isNotNull(), risk_level(mean_rain))
        )
    )


def rankings_for_all_year_ranges(incidents: DataFrame) -> DataFrame:
    """Rank provinces for every year range whose start and end years have events.

    Events are pre-aggregated to a few rows per province and year, then exploded across the ranges
    that contain them. A district is counted only in its first event year within a range, where its
    previous event year is null or before the range. This reduces the distinct count to a sum.
    """
    sums = {name: F.sum(name) for name in ("flood_events", *_HEADLINE_IMPACTS)}
    events = incidents.withColumn("flood_events", F.lit(1))
    district_years = materialize(
        events.groupBy("provinsi", "kabupaten", "tahun").agg(*alias_columns(sums))
    )
    # Safe to collect to the driver: four-digit years bound the size of this list.
    (years,) = district_years.agg(F.collect_set("tahun")).first()
    exploded_years = F.explode(F.lit(years).cast("array<int>"))

    year = F.col("tahun")
    year_from = F.col("year_from")
    year_to = F.col("year_to")
    previous_year = F.lag(year).over(
        Window.partitionBy("provinsi", "kabupaten").orderBy(year)
    )
    is_first_in_range = F.col("previous").isNull() | (F.col("previous") < year_from)
    district_count = F.sum(F.when(is_first_in_range, F.col("districts"))).alias(
        "districts"
    )
    rank_window = Window.partitionBy(year_from, year_to).orderBy(
        F.desc("flood_events"), "provinsi"
    )
    rank_no = F.row_number().over(rank_window).alias("rank_no")
    return (
        district_years.where(F.col("provinsi").isNotNull())
        .withColumn("previous", previous_year)
        .groupBy("provinsi", "tahun", "previous")
        .agg(*alias_columns(sums), F.count("kabupaten").alias("districts"))
        .withColumn("year_from", exploded_years)
        .where(year_from <= year)
        .withColumn("year_to", exploded_years)
        .where(year_to >= year)
        .groupBy(year_from, year_to, "provinsi")
        .agg(*alias_columns(sums), district_count)
        .select(year_from, year_to, "provinsi", rank_no, *sums, "districts")
    )
