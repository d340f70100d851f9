"""One-hot encoding of the most frequent land-cover classes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.functions.columns import explode_rows

NUM_ENCODED_CLASSES = 5


def get_indicator_names(
    environment: DataFrame, num_classes: int = NUM_ENCODED_CLASSES
) -> dict[str, str]:
    """Map the top classes to indicator names, ordered by descending frequency, then class name."""
    indicator_name = F.concat(
        F.lit("lc_"), F.translate(F.lower("landcover_class"), " -", "__")
    )
    counts_df = environment.groupBy("landcover_class").agg(
        F.count("landcover_class").alias("records")
    )
    ranked_df = counts_df.where(F.col("records") > 0).orderBy(
        F.desc("records"), "landcover_class"
    )
    return dict(
        ranked_df.limit(num_classes).select("landcover_class", indicator_name).collect()
    )


def add_indicator_columns(
    records: DataFrame, indicator_names: dict[str, str]
) -> DataFrame:
    """Add ``lc_column`` (the name of the row's active indicator) and one column per indicator."""
    cases = [
        F.when(F.col("landcover_class") == category, name)
        for category, name in indicator_names.items()
    ]
    labelled_df = records.withColumn(
        "lc_column", F.coalesce(*cases, F.lit(None).cast("string"))
    )
    # Add a suffix so that a class named 'Column' does not overwrite lc_column.
    output_names = {
        name: f"{name}_" if name == "lc_column" else name
        for name in indicator_names.values()
    }
    return labelled_df.withColumns(
        {column: indicator_column(name) for name, column in output_names.items()}
    )


def indicator_column(name: str) -> Column:
    """Return a column that is 1 where ``lc_column`` equals ``name`` and 0 otherwise."""
    return F.col("lc_column").eqNullSafe(name).cast("int")


def build_long_indicators(environment: DataFrame) -> DataFrame:
    """Return the indicators in long format, with a fixed schema and a row per record and class."""
    flags = [
        {
            "class_rank": rank,
            "lc_column": name,
            "flag": F.col("landcover_class").eqNullSafe(category).cast("int"),
        }
        for rank, (category, name) in enumerate(
            get_indicator_names(environment).items(), start=1
        )
    ]
    if not flags:
        placeholder = {"class_rank": 0, "lc_column": "", "flag": 0}
        return environment.select("record_no", explode_rows([placeholder])).where(
            F.lit(False)
        )
    return environment.select("record_no", explode_rows(flags))
