"""Distributed connected components for an edge list of any size with long integer node ids."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.llm.arrays import Batches, find_roots
from freshet.llm.corpus import stored
from freshet.operators.combine import lookup_join

EDGE_SCHEMA = "node long, parent long"
EDGES_PER_TASK = 1_000_000


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to the minimum node of its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        parents = find_roots(parents)
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = parents != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "parent": nodes[parents[is_leaf]]})


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each non-root ``node`` with its component's root (minimum node) as ``parent``.

    ``edges`` has the same two columns and is treated as undirected. Each iteration first contracts
    partitions of about ``links_per_task`` edges locally. While components still span partitions, a
    large-star and a small-star step follow (Kiveris et al., 2014). The number of iterations is
    polylogarithmic in the component size. No step needs all of a node's edges in one task.
    """
    edges = stored(edges)
    while True:
        n_partitions = max(1, math.ceil(edges.count() / links_per_task))
        edges = stored(
            edges.repartition(n_partitions).mapInArrow(_contract_partition, EDGE_SCHEMA)
        )
        if _find_unconverged_nodes(edges).isEmpty():
            return edges
        edges = stored(_small_star(stored(_large_star(edges))))


def _contract_partition(batches: Batches) -> Batches:
    if partition := list(batches):
        yield build_star_edges(
            *[column.to_numpy() for column in pa.Table.from_batches(partition).columns]
        )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that have a parent and at least one other edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return degrees.where("is_child = 1 AND n > 1")


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = lookup_join(edges, grandparents, ["parent"])
    return joined.select(
        "node", F.coalesce("smallest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its minimum parent."""
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = lookup_join(edges, _get_min_parents(edges), ["node"])
    return joined.select(
        child.alias("node"), F.col("smallest").alias("parent")
    ).distinct()
