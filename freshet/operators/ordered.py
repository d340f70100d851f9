"""Skew-tolerant window calculations for groups that are too large for a single task.

A standard window sends a whole group to one task. :class:`OrderedGroups` first checks a bounded
sample for oversized groups. If there are none, it uses a standard window. Otherwise it
range-partitions those groups into blocks and evaluates the window per block, supplying each block
with the aggregates or rows it needs from the others. The sample only determines the block
boundaries; results are exact either way.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from freshet.functions.columns import pushdown_barrier, alias_columns, sort_key
from freshet.sources.workspace import checkpoint_to_shared_folder

BLOCK_ROWS_SETTING = "spark.freshet.minRowsPerBlock"
_DEFAULT_BLOCK_ROWS = 100_000
_BLOCKS_PER_PARTITION = 4
_SAMPLES_PER_BLOCK = 256
_MAX_WINDOW_OFFSET = 32

_PLACE = "_place"
_GROUP = "_group"
_BLOCK = "_block"
_SHIFT = "_shift"
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

WindowColumns = Callable[[WindowSpec], dict[str, Column]]


def min_block_rows(spark: SparkSession) -> int:
    """Return the number of rows per group that a single task can always process safely."""
    return int(spark.conf.get(BLOCK_ROWS_SETTING, str(_DEFAULT_BLOCK_ROWS)))


class OrderedGroups:
    """Window operations on ``rows``, partitioned by ``keys`` and sorted ascending by ``order``.

    Null keys compare equal. The constructor counts ``rows`` and samples it if it is large. Each
    method takes its own input, so the boundaries can be reused for DataFrames derived from ``rows``.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ):
        self._keys = list(keys)
        self._order = list(order)
        self._place = F.struct(
            sort_key(keys or [F.lit(0)]).alias("group"),
            sort_key(order).alias("position"),
        )
        self._sample, self._sampled_per_block = self._take_sample(rows)
        self._cuts = [] if self._sample is None else self._sampled_near_cuts(0)

    @property
    def is_split(self) -> bool:
        """Whether any group is split into blocks."""
        return bool(self._cuts)

    def running_totals(
        self, rows: DataFrame, measures: Mapping[str, Column]
    ) -> DataFrame:
        """Add each non-null measure's running sum ``<name>`` and group total ``<name>_total``."""
        running = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        unbounded = self._window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        local_sums = {
            name: F.sum(value).over(running) for name, value in measures.items()
        }
        local_sums |= {
            f"{name}_total": F.sum(value).over(unbounded)
            for name, value in measures.items()
        }
        if not self.is_split:
            return rows.withColumns(local_sums)

        cross_block_sums, combined = {}, {}
        for name in measures:
            cross_block_sums[f"_before_{name}"] = F.sum(name).over(
                _preceding_blocks_window()
            )
            cross_block_sums[f"_all_{name}"] = F.sum(name).over(
                Window.partitionBy(_GROUP)
            )
            combined[name] = local_sums[name] + F.zeroifnull(f"_before_{name}")
            combined[f"{name}_total"] = F.coalesce(
                f"_all_{name}", local_sums[f"{name}_total"]
            )
        blocks = self._in_blocks(rows)
        block_sums = self._summarise(
            blocks, {name: F.sum(value) for name, value in measures.items()}
        )
        return (
            _join_block_summaries(blocks, block_sums, cross_block_sums)
            .withColumns(combined)
            .drop(_GROUP, _BLOCK, *cross_block_sums)
        )

    def fill_forward(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Forward-fill nulls in ``columns`` with the group's previous non-null value, if any."""
        running = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        local_fills = {
            name: F.last(name, ignorenulls=True).over(running) for name in columns
        }
        if not self.is_split:
            return rows.withColumns(local_fills)

        def last_non_null(name: str) -> Column:
            return F.max_by(
                name, F.when(F.col(name).isNotNull(), sort_key(self._order))
            )

        blocks = self._in_blocks(rows)
        last_values = self._summarise(
            blocks, {name: last_non_null(name) for name in columns}
        )
        cross_block_fills = {
            f"_before_{name}": F.last(name, ignorenulls=True).over(
                _preceding_blocks_window()
            )
            for name in columns
        }
        combined = {
            name: F.coalesce(local_fills[name], f"_before_{name}") for name in columns
        }
        return (
            _join_block_summaries(blocks, last_values, cross_block_fills)
            .withColumns(combined)
            .drop(_GROUP, _BLOCK, *cross_block_fills)
        )

    def with_neighbours(
        self, rows: DataFrame, build_columns: WindowColumns, back: int, ahead: int = 0
    ) -> DataFrame:
        """Add window columns that read at most ``back`` preceding and ``ahead`` following rows.

        Rows near a boundary are replicated into the adjacent block. The overlap is measured in
        sampled rows, so it spans at least that many actual rows, provided ``rows`` contains every
        sampled row.
        """
        if max(back, ahead) > _MAX_WINDOW_OFFSET:
            raise ValueError(
                f"a window may reach at most {_MAX_WINDOW_OFFSET} rows either way"
            )
        if not self.is_split:
            return rows.withColumns(build_columns(self._window()))

        block = F.col(_BLOCK)
        min_shift = max_shift = F.lit(0)
        if back:
            overlap_start = F.get(
                self._literal(self._sampled_near_cuts(1 - back)), block
            )
            max_shift = F.when(self._place >= overlap_start, 1).otherwise(0)
        if ahead:
            overlap_end = F.get(
                self._literal(self._sampled_near_cuts(ahead)), block - 1
            )
            in_overlap = overlap_end.isNull() | (self._place <= overlap_end)
            min_shift = F.when(
                self._cut_in_group(block - 1) & in_overlap, -1
            ).otherwise(0)
        return (
            self._in_blocks(rows)
            .withColumn(_SHIFT, F.explode(F.sequence(min_shift, max_shift)))
            .withColumn(_BLOCK, block + F.col(_SHIFT))
            .withColumns(build_columns(self._window()))
            .where(F.col(_SHIFT) == 0)
            .drop(_GROUP, _BLOCK, _SHIFT)
        )

    def _window(self) -> WindowSpec:
        partition_keys = [_BLOCK, *self._keys] if self.is_split else self._keys
        return Window.partitionBy(*partition_keys).orderBy(*self._order)

    def _take_sample(self, rows: DataFrame) -> tuple[DataFrame | None, int]:
        """Return sampled sort keys and the samples per block, or ``(None, 0)`` for small inputs.

        Block size scales with the data, so the number of boundaries and the sample size are bounded
        by the number of shuffle partitions.
        """
        spark = rows.sparkSession
        row_count = rows.count()
        if row_count <= min_block_rows(spark):
            return None, 0
        max_blocks = _BLOCKS_PER_PARTITION * int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        block_rows = max(
            min_block_rows(spark), row_count // max_blocks, _MAX_WINDOW_OFFSET
        )
        samples_per_block = min(_SAMPLES_PER_BLOCK, block_rows)
        sample = rows.sample(samples_per_block / block_rows, seed=0).select(
            self._place.alias(_PLACE)
        )
        return checkpoint_to_shared_folder(sample.hint("rebalance")), samples_per_block

    def _sampled_near_cuts(self, offset: int) -> list[str]:
        """Return the sort key ``offset`` sampled rows after each boundary, in order, as JSON."""
        group_window = Window.partitionBy(f"{_PLACE}.group").orderBy(
            f"{_PLACE}.position"
        )
        key_json = F.coalesce(
            F.to_json("near", _MICROSECOND_TIMESTAMP_OPTIONS), F.lit("null")
        ).alias("near")
        (sort_keys,) = (
            self._sample.withColumn("near", F.lead(_PLACE, offset).over(group_window))
            .withColumn("number", F.row_number().over(group_window))
            .where(F.col("number") % self._sampled_per_block == 0)
            .agg(F.sort_array(F.collect_list(F.struct(_PLACE, key_json)))["near"])
            .first()
        )
        return sort_keys

    def _literal(self, sort_keys: Sequence[str]) -> Column:
        array_type = ArrayType(self._sample.schema[_PLACE].dataType)
        return F.from_json(
            F.lit(f"[{','.join(sort_keys)}]"),
            array_type,
            _MICROSECOND_TIMESTAMP_OPTIONS,
        )

    def _in_blocks(self, rows: DataFrame) -> DataFrame:
        """Assign each row a block index (the number of boundaries before it) by binary search.

        Each step of the search is a projection over one level of the search tree. Spark generates
        code for these, whereas it would interpret a loop written with ``aggregate``.
        """
        node = F.col("_node")
        search_df = rows.withColumns({_PLACE: self._place, "_node": F.lit(0)})
        for height in reversed(range(len(self._cuts).bit_length())):
            level = self._literal(self._cuts[2**height - 1 :: 2 ** (height + 1)])
            is_after_boundary = (
                (F.get(level, node) < F.col(_PLACE)).eqNullSafe(True).cast("int")
            )
            search_df = search_df.withColumn(
                "_node", F.shiftleft(node, 1).bitwiseOR(is_after_boundary)
            )
        block_columns = pushdown_barrier({_GROUP: F.col(_PLACE)["group"], _BLOCK: node})
        return search_df.select("*", block_columns).drop(_PLACE, "_node")

    def _cut_in_group(self, index: Column) -> Column:
        return F.get(self._literal(self._cuts), index)["group"] == F.col(_GROUP)

    def _summarise(
        self, blocks: DataFrame, aggregates: Mapping[str, Column]
    ) -> DataFrame:
        """Aggregate the split groups to one row per block, giving at most two rows per boundary."""
        in_split_group = self._cut_in_group(F.col(_BLOCK)) | self._cut_in_group(
            F.col(_BLOCK) - 1
        )
        return (
            blocks.where(in_split_group)
            .groupBy(_GROUP, _BLOCK)
            .agg(*alias_columns(aggregates))
        )


def _preceding_blocks_window() -> WindowSpec:
    return (
        Window.partitionBy(_GROUP)
        .orderBy(_BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _join_block_summaries(
    blocks: DataFrame, summaries: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Join per-block ``columns`` to the rows. The boundary count limits the broadcast size."""
    per_block = summaries.select(_GROUP, _BLOCK, *alias_columns(columns))
    return blocks.join(F.broadcast(per_block), [_GROUP, _BLOCK], "left")
