"""Deterministic random splits and samples.

Randomness comes from a seeded hash of each row's ID columns, never from ``rand``. Results
therefore don't depend on row order or file layout, and are stable across task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshet.domain import SEED
from freshet.functions.columns import alias_columns
from freshet.operators.combine import null_safe_join
from freshet.operators.ordered import OrderedGroups, min_block_rows
from freshet.sources.workspace import materialize

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
FOLDS = 5
# Number of leading hash bits used to divide each stratum into buckets of similar size.
_BAND_BITS = 12


def random_draw(ids: Sequence[str], seed: int) -> Column:
    """Return a uniform 64-bit hash that depends only on the seed and the ``ids`` columns."""
    return F.xxhash64(F.lit(seed), *ids)


def shuffle_within_strata(
    rows: DataFrame, ids: Sequence[str], strata: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Add a random 1-based rank per stratum as ``draw`` and the stratum size as ``draw_total``."""
    groups = OrderedGroups(rows, strata, [random_draw(ids, seed), *ids])
    return groups.running_totals(rows, {"draw": F.lit(1)})


def stratified_split(
    rows: DataFrame,
    ids: Sequence[str],
    stratum: str,
    test_fraction: float = 0.2,
    validation_fraction: float = 0.0,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column whose proportions are exact to the nearest row in every stratum.

    ``validation_fraction`` applies to the rows that remain after the test rows are held out.

    Splits are consecutive ranges in the order of :func:`shuffle_within_strata`. To avoid a full
    sort, large inputs are counted in narrow hash buckets. Only buckets containing a split boundary
    are ranked; all other rows avoid a shuffle, however wide they are. Strata are class labels, so
    their cardinality is assumed to be low.
    """
    size = F.col("draw_total")
    test_end = F.round(size * test_fraction)
    cutoffs = {
        TEST: test_end,
        VALIDATION: test_end + F.round((size - test_end) * validation_fraction),
    }

    def with_split(
        df: DataFrame, position: Column, cutoffs: dict[str, Column]
    ) -> DataFrame:
        split = F.when(position <= cutoffs[TEST], TEST).when(
            position <= cutoffs[VALIDATION], VALIDATION
        )
        return df.select(*rows.columns, split.otherwise(TRAIN).alias("split"))

    if rows.count() <= min_block_rows(rows.sparkSession):
        return with_split(
            shuffle_within_strata(rows, ids, [stratum], seed), F.col("draw"), cutoffs
        )

    bucket, bucket_offset, bucket_end = map(F.col, ("_band", "_before", "_through"))
    bucketed = rows.withColumn(
        "_band", F.shiftright(random_draw(ids, seed), 64 - _BAND_BITS)
    )
    last_buckets = {
        f"_{name}": F.max(F.when(bucket_end <= cutoff, bucket))
        for name, cutoff in cutoffs.items()
    }
    spans_boundary = F.exists(
        F.array(*cutoffs.values()),
        lambda cutoff: (bucket_offset < cutoff) & (cutoff < bucket_end),
    )
    boundary_buckets = F.map_from_entries(
        F.collect_list(F.when(spans_boundary, F.struct(bucket, bucket_offset)))
    )
    split_bounds = (
        bucketed.groupBy(stratum, bucket)
        .agg(F.count("*").alias("_rows"))
        .withColumn(
            "_through", F.sum("_rows").over(Window.partitionBy(stratum).orderBy(bucket))
        )
        .withColumn("_before", bucket_end - F.col("_rows"))
        .withColumn("draw_total", F.sum("_rows").over(Window.partitionBy(stratum)))
        .groupBy(stratum)
        .agg(
            *alias_columns(
                last_buckets | {"_cut_bands": boundary_buckets, "_size": F.max(size)}
            )
        )
    )
    joined = null_safe_join(
        bucketed, F.broadcast(materialize(split_bounds)), [stratum], "inner"
    )
    joined = joined.withColumn("_before", F.try_element_at("_cut_bands", bucket)).drop(
        "_cut_bands"
    )
    interior_rows = joined.where(bucket_offset.isNull())
    boundary_rows = materialize(joined.where(bucket_offset.isNotNull()))
    ranked = shuffle_within_strata(
        boundary_rows, ids, [stratum, "_band"], seed
    ).withColumns({"draw": bucket_offset + F.col("draw"), "draw_total": F.col("_size")})
    split_by_bucket = with_split(
        interior_rows, bucket, {name: F.col(f"_{name}") for name in cutoffs}
    )
    return split_by_bucket.union(with_split(ranked, F.col("draw"), cutoffs))


def assign_stratified_folds(
    rows: DataFrame,
    ids: Sequence[str],
    stratum: str,
    folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add a 0-based ``fold`` column. Fold sizes differ by at most one within each stratum."""
    fold = F.pmod(F.col("draw") - 1, folds).cast("int")
    return shuffle_within_strata(rows, ids, [stratum], seed).select(
        *rows.columns, fold.alias("fold")
    )


def stable_split(
    rows: DataFrame, ids: Sequence[str], test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add ``split`` from a hash of ``ids``, so assignments are stable and need no shuffle."""
    uniform = random_draw(ids, seed) / 2.0**64 + 0.5
    return rows.withColumn(
        "split", F.when(uniform < test_fraction, TEST).otherwise(TRAIN)
    )


def sample_fixed_size(
    rows: DataFrame, ids: Sequence[str], size: int, seed: int = SEED
) -> DataFrame:
    """Return a uniform sample of exactly ``size`` rows, or all rows if there are fewer."""
    return rows.orderBy(random_draw(ids, seed), *ids).limit(size)
