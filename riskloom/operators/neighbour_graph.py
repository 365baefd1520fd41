"""Approximate nearest neighbours, with a bounded number of comparisons per row and iteration.

The neighbour graph is initialized from the leaves of a few random projection trees. NN-Descent
(Dong, Charikar and Li, WWW 2011) then refines it by comparing each row's neighbours with one
another until convergence. The algorithm and its settings are the same for every input size.

The input and output schemas match those of :mod:`riskloom.operators.neighbours`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit, posexplode

from riskloom.functions import vectors
from riskloom.functions.expressions import add_columns, alias_expressions
from riskloom.functions.randomness import DEFAULT_SEED, seeded_hash, seeded_uniform
from riskloom.operators.neighbours import NUM_NEIGHBOURS, top_k_neighbours
from riskloom.operators.ordering import number_rows
from riskloom.operators.sampling import sample_rows
from riskloom.operators.skew import LookupTable
from riskloom.runtime import materialize, get_parallelism

# Number of candidate neighbours retained per row. The search stays accurate as long as this is
# at least the intrinsic dimensionality of the data.
GRAPH_WIDTH = 32

_NUM_TREES = 4
_TREE_DEPTH = 62

# Stop once an iteration replaces at most this fraction of the requested neighbours.
_CONVERGENCE_THRESHOLD = 0.01


def approximate_neighbours(
    points: DataFrame,
    count: int = NUM_NEIGHBOURS,
    seed: int = DEFAULT_SEED,
    width: int = GRAPH_WIDTH,
    comparisons: Accumulator | None = None,
) -> DataFrame:
    """Find ``count`` approximate nearest neighbours per row, with high recall and exact distances.

    Each iteration computes at most ``(2 * width + 1) ** 2`` distances per row. The optional
    ``comparisons`` accumulator counts them.
    """
    width = max(width, count)
    nodes = materialize(points.selectExpr("bigint(row_id) AS row_id", "features"))
    num_nodes = nodes.count()

    def compare_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, num_comparisons = vectors.find_neighbour_candidates(
                batch["members"], width
            )
            if comparisons is not None:
                comparisons.add(num_comparisons)
            yield pairs

    def generate_candidates(members: DataFrame) -> DataFrame:
        # Groups are small but CPU-intensive, so Spark must not coalesce partitions by size.
        num_partitions = min(
            num_nodes // width + 1, get_parallelism(points.sparkSession)
        )
        groups = members.repartition(num_partitions, "group").groupBy("group")
        member_lists = groups.agg(
            expr("collect_list(struct(row_id, features, radius, known)) members")
        )
        candidates = member_lists.mapInArrow(
            compare_members, "row_id BIGINT, neighbour_id BIGINT, distance DOUBLE"
        )
        return candidates.dropDuplicates(["row_id", "neighbour_id"]).withColumn(
            "is_new", lit(True)
        )

    initial_state = {"radius": "double('inf')", "known": "array(row_id)"}
    candidates = generate_candidates(
        add_columns(
            _assign_tree_leaves(nodes, num_nodes, 2 * width, seed), initial_state
        )
    )
    while True:
        graph = materialize(top_k_neighbours(candidates, width))
        top_k = graph.where(f"neighbour_no <= {count}")
        if top_k.where("is_new").count() <= _CONVERGENCE_THRESHOLD * count * num_nodes:
            return top_k.drop("is_new")
        existing_edges = graph.drop("neighbour_no").withColumn("is_new", lit(False))
        candidates = existing_edges.unionByName(
            generate_candidates(_build_neighbourhoods(nodes, graph, width))
        )


def _assign_tree_leaves(
    nodes: DataFrame, num_nodes: int, leaf_size: int, seed: int
) -> DataFrame:
    """Return one row per node and tree, with the leaf ID as ``group``.

    Each tree level splits halfway between two sampled nodes. Nodes are sorted by tree path and
    divided into equal-sized buckets, so leaves stay balanced even with duplicate vectors.
    """
    if not num_nodes:
        return nodes.withColumn("group", col("row_id"))
    random_key = seeded_uniform(seed, "planes", "row_id")
    sample = sample_rows(
        nodes, 2 * _NUM_TREES * _TREE_DEPTH, num_nodes, random_key
    ).toArrow()["features"]
    pivot_indices = np.random.default_rng(seed).integers(
        len(sample), size=(2, _NUM_TREES, _TREE_DEPTH)
    )
    pivots = vectors.to_matrix(sample)[pivot_indices]

    @arrow_udf("array<bigint>")
    def compute_paths(features: pa.Array) -> pa.Array:
        return vectors.tree_paths(vectors.to_matrix(features), *pivots)

    node_paths = nodes.select(
        "row_id", posexplode(compute_paths("features")).alias("tree", "path")
    )
    sort_keys = ["tree", "path", expr(seeded_hash(seed, "leaf", "tree", "row_id"))]
    num_leaves = max(num_nodes // leaf_size, 1)
    leaf_expr = f"floor(place % {num_nodes}L / {num_nodes}D * {num_leaves}L)"
    numbered = number_rows(materialize(node_paths), sort_keys, "place", first=0).rows
    return numbered.selectExpr(
        "row_id", f"tree * {num_leaves}L + {leaf_expr} AS group"
    ).join(nodes, "row_id")


def _build_neighbourhoods(nodes: DataFrame, graph: DataFrame, width: int) -> DataFrame:
    """Build a ``group`` per node: the node, its neighbours and its nearest reverse neighbours."""
    reverse_edges = graph.selectExpr(
        "neighbour_id AS row_id", "row_id AS neighbour_id", "distance"
    )
    edges = graph.drop("is_new").unionByName(top_k_neighbours(reverse_edges, width))
    members = edges.selectExpr(
        "row_id AS group", "explode(array(row_id, neighbour_id)) AS row_id"
    )
    state_aggs = {"radius": "max(distance)", "known": "collect_list(neighbour_id)"}
    node_state = LookupTable.build(
        graph.groupBy("row_id")
        .agg(*alias_expressions(state_aggs))
        .join(nodes, "row_id")
    )
    return node_state.attach(members.distinct(), ["row_id"], keys_from=reverse_edges)
