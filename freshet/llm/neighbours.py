"""Approximate nearest neighbour search by cosine similarity, with a robust-pruned graph per shard.

Vectors are hash-partitioned by id, so shards stay balanced however the vectors cluster. Each block
of queries is run against every shard, and the per-shard results are merged and ranked.

Input DataFrames need ``vec_id`` and ``embedding``; other columns are ignored. A row is dropped if
its id is null, or if its vector is null, empty, zero or has a null or non-finite component. Rows
that share an id are deduplicated by keeping the lexicographically smallest vector. Only vectors of
the same dimension are compared.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from freshet.llm.arrays import flatten_lists, lengths_to_offsets, concat_ranges
from freshet.llm.corpus import stored
from freshet.llm.pruned_graph import GraphOptions, PrunedGraph

SHARD_ROWS = 8_192
QUERY_BLOCK_SIZE = 16_384
SEARCH_BEAM_WIDTH = 96
_SEARCH_BATCH_SIZE = 128
_INDEX_SCHEMA = pa.schema(
    {
        "dimensions": pa.int32(),
        "shard": pa.int64(),
        "embedding": pa.list_(pa.field("element", pa.float64())),
        "vec_ids": pa.list_(pa.field("element", pa.int64())),
        "node": pa.int32(),
        "edges": pa.list_(pa.field("element", pa.int32())),
        "is_entry": pa.bool_(),
    }
)
_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


def build_index(
    vectors: DataFrame,
    shard_rows: int = SHARD_ROWS,
    options: GraphOptions = GraphOptions(),
) -> DataFrame:
    """Index ``vectors`` in shards of about ``shard_rows`` rows. The index can be saved and reused.

    It has one row per node. Identical vectors in a shard share a node, which lists all their ids.
    """
    valid_vectors = stored(_clean_vectors(vectors))

    def build_shard(shard: pa.Table) -> pa.Table:
        ids, counts = flatten_lists(shard["vec_ids"].combine_chunks())
        shard = shard.take(np.argsort(ids.to_numpy()[lengths_to_offsets(counts)[:-1]]))
        graph = PrunedGraph.build(
            _normalize_vectors(_to_matrix(shard["embedding"])), options
        )
        nodes = np.arange(len(shard), dtype=np.int32)
        columns = [
            *shard.columns,
            nodes,
            list(graph.edges),
            np.isin(nodes, graph.entries),
        ]
        return pa.table(columns, schema=_INDEX_SCHEMA)

    return stored(
        valid_vectors.withColumn(
            "shard", _hash_bucket(math.ceil(valid_vectors.count() / shard_rows))
        )
        .repartition("dimensions", "shard")
        .groupBy("dimensions", "shard", "embedding")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("vec_ids"))
        .groupBy("dimensions", "shard")
        .applyInArrow(build_shard, from_arrow_schema(_INDEX_SCHEMA))
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam_width: int = SEARCH_BEAM_WIDTH,
    block_queries: int = QUERY_BLOCK_SIZE,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query, excluding the query's own id.

    The columns are ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the cosine
    similarity of the original vectors in double precision. Ties go to the smaller id. A larger
    ``beam_width`` improves recall but takes longer.
    """

    def search_shard(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(nodes):
            return _RESULT_SCHEMA.empty_table()
        shard = _Shard(nodes)
        batches = query_block.combine_chunks().to_batches(_SEARCH_BATCH_SIZE)
        results = [
            shard.answer(batch, k, max(beam_width, k + 1))
            for batch in batches
            if len(batch)
        ]
        return pa.Table.from_batches(results, _RESULT_SCHEMA)

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(count, 1) - 1)))

    queries = stored(_clean_vectors(queries))
    n_blocks = math.ceil(queries.count() / block_queries)
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    keys = "dimensions", "shard", "block"
    shard_queries = queries.withColumn("block", _hash_bucket(n_blocks)).withColumn(
        "shard", explode_range(n_shards)
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        index.withColumn("block", explode_range(n_blocks))
        .groupBy(*keys)
        .cogroup(shard_queries.groupBy(*keys))
        .applyInArrow(search_shard, from_arrow_schema(_RESULT_SCHEMA))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )


class _Shard:
    """A single index shard, loaded into memory within a task."""

    def __init__(self, nodes: pa.Table):
        nodes = nodes.sort_by("node")
        ids, self._n_ids = flatten_lists(nodes["vec_ids"].combine_chunks())
        self._ids, self._first_ids = ids.to_numpy(), lengths_to_offsets(self._n_ids)
        self._vectors = _rescale_vectors(_to_matrix(nodes["embedding"]))
        entry_points = np.flatnonzero(nodes["is_entry"].to_numpy())
        self._graph = PrunedGraph(
            _normalize_vectors(self._vectors), _to_matrix(nodes["edges"]), entry_points
        )

    def answer(
        self, query_batch: pa.RecordBatch, k: int, beam_width: int
    ) -> pa.RecordBatch:
        """Return at least the top ``k`` ids found per query, with exact cosine similarities."""
        queries = _rescale_vectors(
            _to_matrix(pa.chunked_array([query_batch["embedding"]]))
        )
        nodes = self._graph.nearest(_normalize_vectors(queries), beam_width)
        candidates = self._vectors[nodes]
        norms = np.linalg.norm(candidates, axis=2) * np.linalg.norm(
            queries, axis=1, keepdims=True
        )
        scores = np.where(
            nodes >= 0, (candidates * queries[:, None]).sum(axis=2) / norms, -np.inf
        )

        # Nodes are ordered by their smallest id. Keep k + 1 in case the query matches itself.
        top = np.lexsort([nodes, -scores])[:, : k + 1]
        nodes = np.take_along_axis(nodes, top, 1)
        scores = np.take_along_axis(scores, top, 1)
        rows = np.nonzero(nodes >= 0)[0]
        scores = scores[nodes >= 0]
        nodes = nodes[nodes >= 0]
        id_counts = np.minimum(self._n_ids[nodes], k + 1)
        query_ids = query_batch["vec_id"].to_numpy()[rows].repeat(id_counts)
        vec_ids = self._ids[concat_ranges(self._first_ids[nodes], id_counts)]
        results = pa.record_batch(
            [query_ids, vec_ids, scores.repeat(id_counts)], schema=_RESULT_SCHEMA
        )
        return results.filter(query_ids != vec_ids)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    embedding = F.col("embedding")
    is_finite = F.forall(embedding, lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists(embedding, lambda value: value != 0)
    return (
        vectors.select(F.col("vec_id").cast("long"), embedding.cast("array<double>"))
        .where(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
        .groupBy("vec_id")
        .agg(F.min(embedding).alias("embedding"))
        .withColumn("dimensions", F.size(embedding))
    )


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(max(n_buckets, 1)))


def _to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow without changing cosine similarity."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_vectors(vectors)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)
