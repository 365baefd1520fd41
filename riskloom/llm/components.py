"""Distributed connected components over an edge list, without collecting it on one machine.

Each task contracts a bounded number of edges locally. Small-star and large-star steps (Kiveris
et al., 2014) then propagate the results across tasks until every component is a star.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from riskloom.operators.skew import LookupTable
from riskloom.runtime import materialize
from riskloom.settings import ConfigLimit

EDGE_SCHEMA = "node BIGINT, other BIGINT"

# Approximate number of edges that a task contracts at a time.
EDGES_PER_TASK = ConfigLimit("spark.riskloom.llm.linksPerTask", 250_000)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node reachable from it.

    That smallest node has no output row of its own. ``edges`` must match ``EDGE_SCHEMA``. Edges are
    undirected and may be duplicated; self-loops and edges with a null endpoint are ignored.
    """
    edges_per_task = EDGES_PER_TASK.of(edges.sparkSession)
    edges = edges.select("node", "other").where("node != other")
    while True:
        edges = _contract_edges(materialize(edges), edges_per_task)
        if _is_star_forest(edges):
            return edges.withColumnRenamed("other", "component")
        edges = _large_star(materialize(_small_star(edges)))


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Return edges that connect each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root = root != np.arange(len(nodes))
    return pa.table({"node": nodes[non_root], "other": nodes[root[non_root]]})


def _contract_edges(edges: DataFrame, edges_per_task: int) -> DataFrame:
    def contract(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = np.empty((2, 0), np.int64)
        for chunk in chunks:
            buffer = np.concatenate([buffer, [chunk["node"], chunk["other"]]], axis=1)
            if buffer.shape[1] >= edges_per_task:
                yield from build_star_edges(*buffer).to_batches()
                buffer = buffer[:, :0]
        yield from build_star_edges(*buffer).to_batches()

    return materialize(
        edges.coalesce(edges.count() // edges_per_task + 1).mapInArrow(
            contract, EDGE_SCHEMA
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, other, false) AS (node, points)")
    nodes = endpoints.groupBy("node").agg(expr("any(points) AND count(*) > 1 AS busy"))
    return nodes.where("busy").count() == 0


def _find_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its out-neighbours to the smallest of those neighbours."""
    with_parent = LookupTable.build(_find_parents(edges)).attach(edges, ["node"])
    new_edges = with_parent.selectExpr(
        "IF(other = parent, node, other) AS node", "parent AS other"
    )
    return new_edges.distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's smallest out-neighbour, if there is one."""
    parents = LookupTable.build(_find_parents(edges).withColumnRenamed("node", "other"))
    new_edges = parents.attach(edges, ["other"]).selectExpr(
        "node", "coalesce(parent, other) AS other"
    )
    return new_edges.distinct()
