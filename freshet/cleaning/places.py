"""Lookup table that maps raw place names to their standardized form."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.cleaning.environment import SUBDISTRICT
from freshet.cleaning.weather import VILLAGE
from freshet.functions.text import standard_name
from freshet.operators.combine import union_all


def build_place_name_lookup(
    reports: DataFrame, records: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return each distinct raw name with its standardized form, match key and occurrence count.

    Names are aggregated first, so each distinct value is standardized only once.
    """
    sources = (
        (reports, ("provinsi", "kabupaten")),
        (records, SUBDISTRICT),
        (readings, VILLAGE),
    )
    raw_names_df = union_all(
        df.select(F.explode(F.array(*columns)).alias("raw_name"))
        for df, columns in sources
    )
    counts_df = (
        raw_names_df.dropna().groupBy("raw_name").agg(F.count("*").alias("uses"))
    )
    return counts_df.withColumn(
        "standard_name", standard_name(F.col("raw_name"))
    ).select(
        "raw_name", "standard_name", F.lower("standard_name").alias("match_key"), "uses"
    )
