"""Clustering of similar shingle sets that share LSH buckets.

A few candidate pairs per set are verified first, which connects almost every cluster in linear
time. The remaining pairs are compared only in buckets that still span several clusters. These
comparisons run in bounded blocks, and a task emits no more edges than it receives sets. The
resulting clusters are identical to those of an all-pairs comparison within every bucket.

``members`` DataFrames have ``bucket``, ``node`` and the bucket's ``count``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr

from riskloom.functions.expressions import add_columns
from riskloom.llm.batches import flatten_lists
from riskloom.llm.components import EDGE_SCHEMA, connected_components, build_star_edges
from riskloom.llm.joins import with_group_aggregates
from riskloom.llm.words import run_indices
from riskloom.operators.skew import SkewedKeys, LookupTable
from riskloom.runtime import materialize_and_clean_up, materialize
from riskloom.settings import ConfigLimit

# Approximate shingles per comparison block. Blocks are capped at about _MAX_SETS_PER_BLOCK sets.
BLOCK_SHINGLES = ConfigLimit("spark.riskloom.llm.blockShingles", 250_000)
_MAX_SETS_PER_BLOCK = 500

# Maximum number of matrix cells processed at a time when comparing sets.
_MAX_BATCH_CELLS = 1 << 22

_CANDIDATES_PER_NODE = 2


def select_top_pairs(pairs: DataFrame, score_expr: str) -> DataFrame:
    """Select the top ``other`` nodes per ``node``, ranked by the SQL aggregate ``score_expr``."""
    scored = (
        pairs.repartition("node")
        .groupBy("node", "other")
        .agg(expr(score_expr).alias("merit"))
    )
    rank = expr("row_number() OVER (PARTITION BY node ORDER BY merit DESC, other)")
    top_pairs = scored.withColumn("place", rank).where(
        col("place") <= _CANDIDATES_PER_NODE
    )
    return top_pairs.select("node", "other")


def hub_pairs(members: DataFrame) -> DataFrame:
    """Pair each node with the hubs of its buckets.

    A bucket's hub is the member with the most collisions across all buckets. Among near-duplicates
    that is the original, which each edited copy resembles more than it resembles the other copies.
    """
    collisions = members.selectExpr(
        "bucket", "node", "sum(count) OVER (PARTITION BY node) AS met"
    )
    with_hub = with_group_aggregates(
        collisions, "bucket", "max(struct(met, node)).node AS other"
    )
    return select_top_pairs(with_hub.where("node != other"), "count(*)")


def link_similar(
    members: DataFrame, candidate_pairs: DataFrame, sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return the ``component`` of every ``node`` except the smallest in each cluster.

    ``sets`` must have the ``shingles`` of every member, and may contain duplicates.
    """
    sets = materialize(sets.dropDuplicates(["node"]))
    components = connected_components(
        _verify_pairs(materialize(candidate_pairs), sets, threshold_pct)
    )
    candidates = materialize_and_clean_up(
        lambda: _prune_candidates(
            _find_unresolved_members(members, components, sets), threshold_pct
        )
    )
    if candidates.count() == 0:
        return components
    return connected_components(
        components.toDF("node", "other").union(
            _compare_candidates(candidates, threshold_pct)
        )
    )


def with_classes(df: DataFrame, components: DataFrame, counts: DataFrame) -> DataFrame:
    """Add each ``node``'s cluster id as ``class``. ``counts`` has the row ``count`` per node."""
    joined = LookupTable.measure(components).attach_counted(df, ["node"], counts)
    return joined.withColumn("class", coalesce("component", "node")).drop("component")


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold_pct: int) -> DataFrame:
    # Each node has only a few candidate pairs, but hubs can heavily skew the "other" join key.
    hubs = SkewedKeys.find(pairs, ["other"])
    joined = hubs.left_join(pairs.join(sets, "node"), sets.toDF("other", "others"))
    # The Jaccard condition is rearranged so that the intersection is computed only once.
    intersection_size = "size(array_intersect(shingles, others))"
    total_size = "size(shingles) + size(others)"
    return joined.where(
        f"{100 + threshold_pct}L * {intersection_size} >= {threshold_pct}L * ({total_size})"
    )


def _find_unresolved_members(
    members: DataFrame, components: DataFrame, sets: DataFrame
) -> DataFrame:
    """Return the members of buckets that span several components, with their shingle sets.

    Buckets with the same smallest component mostly overlap, so they are grouped as one ``crowd``.
    """
    labelled = members.join(components, "node", "left")
    labelled = materialize(
        labelled.selectExpr("bucket", "node", "nvl(component, node) AS component")
    )
    agg_exprs = "min(component) AS crowd", "max(component) AS last"
    unresolved = with_group_aggregates(
        labelled, "bucket", *agg_exprs, having="crowd < last"
    )
    return materialize(
        unresolved.select("crowd", "node", "component").distinct().join(sets, "node")
    )


def _compare_candidates(candidates: DataFrame, threshold_pct: int) -> DataFrame:
    """Find the remaining edges between components in each candidate group (``crowd``)."""

    def compare_blocks(block_pair: pa.Table) -> pa.Table:
        blocks = block_pair["block"].to_numpy()
        components = block_pair["component"].to_numpy()
        left = np.flatnonzero(blocks == blocks.min())
        right = np.flatnonzero(blocks == blocks.max())
        shingles, sizes = flatten_lists(block_pair["shingles"])
        intersections = _intersection_sizes(shingles, sizes, left, right)
        left_idx, right_idx = np.nonzero(
            100 * intersections
            >= threshold_pct * (sizes[left, None] + sizes[right] - intersections)
        )
        return build_star_edges(
            components[left[left_idx]], components[right[right_idx]]
        )

    return (
        _assign_block_pairs(candidates)
        .groupBy("crowd", "low", "high")
        .applyInArrow(compare_blocks, EDGE_SCHEMA)
    )


def _prune_candidates(candidates: DataFrame, threshold_pct: int) -> DataFrame:
    """Prune candidates by the number of shingles unique to each set within its ``crowd``.

    Texts that collide only on a shared passage produce large buckets. A set with too many unique
    shingles cannot reach the threshold and is dropped. One with half as many is flagged ``loose``:
    two loose sets together have too many unique shingles, so they cannot match each other.
    """
    shingles = candidates.select("crowd", "node", explode("shingles").alias("shingle"))
    frequencies = shingles.groupBy("crowd", "shingle").agg(
        F.min("node").alias("node"), count("*").alias("holders")
    )
    unique_counts = (
        frequencies.where("holders = 1")
        .groupBy("crowd", "node")
        .agg(count("*").alias("own"))
    )
    flagged = add_columns(
        candidates.join(unique_counts, ["crowd", "node"], "left"),
        {"own": "nvl(own, 0)"},
        {"shared": "size(shingles) - own"},
        {"loose": f"100 * shared < {threshold_pct} * (shared + 2 * own)"},
    )
    return flagged.where(f"100 * shared >= {threshold_pct} * (shared + own)").drop(
        "own", "shared"
    )


def _assign_block_pairs(candidates: DataFrame) -> DataFrame:
    """Split each ``crowd`` into blocks, and replicate each set to every block pair it belongs to.

    The largest component and the remaining ``loose`` sets each get dedicated blocks. Neither needs
    comparing with itself, so a huge cluster or a huge number of near misses takes linear work.
    """
    block_size = BLOCK_SHINGLES.of(candidates.sparkSession)
    weight_expr = f"greatest(size(shingles), {block_size // _MAX_SETS_PER_BLOCK})"
    component_weights = candidates.groupBy("crowd", "component").agg(
        expr(f"sum({weight_expr}) AS weight"),
        expr(f"sum(IF(loose, {weight_expr}, 0)) AS loose"),
    )
    group_weights = component_weights.groupBy("crowd").agg(
        expr("max(struct(weight, loose, component)) AS main"),
        expr("sum(weight) AS weight"),
        expr("sum(loose) AS loose"),
    )
    layout = group_weights.selectExpr(
        "crowd",
        "main.component AS main",
        f"ceil(main.weight / {block_size}) AS main_blocks",
        f"ceil((loose - main.loose) / {block_size}) AS loose_blocks",
        f"ceil((weight - loose - main.weight + main.loose) / {block_size}) AS other_blocks",
    )
    assigned = add_columns(
        LookupTable.build(layout).attach(candidates, ["crowd"]),
        {"kind": "CASE WHEN component = main THEN 0 WHEN loose THEN 1 ELSE 2 END"},
        {
            "first": "array(0, main_blocks, main_blocks + loose_blocks)[kind]",
            "blocks": "array(main_blocks, loose_blocks, other_blocks)[kind]",
            "all_blocks": "main_blocks + loose_blocks + other_blocks",
        },
        {"block": "first + pmod(node, blocks)", "skipped": "IF(kind = 2, 0, blocks)"},
    )
    block_pairs = add_columns(
        assigned.where("skipped < all_blocks"),
        {"step": "explode(sequence(skipped, all_blocks - 1))"},
        {"partner": "(first + step) % all_blocks"},
        {"low": "least(block, partner)", "high": "greatest(block, partner)"},
    )
    return block_pairs.select("crowd", "low", "high", "block", "component", "shingles")


def _intersection_sizes(
    shingles: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles each ``left`` set shares with each ``right`` set other than itself."""
    _, column, frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    shared_mask = is_shared[column]
    row = run_indices(sizes)[shared_mask]
    column = (np.cumsum(is_shared) - 1)[column[shared_mask]]
    batch_width = min(_MAX_BATCH_CELLS // len(sizes), np.count_nonzero(is_shared)) + 1
    batch_ids, column = np.divmod(column, batch_width)
    intersections = np.zeros((len(left), len(right)), np.int64)
    for batch_id in range(batch_ids.max(initial=-1) + 1):
        incidence = np.zeros((len(sizes), batch_width), np.float32)
        incidence[row[batch_ids == batch_id], column[batch_ids == batch_id]] = 1
        intersections += (incidence[left] @ incidence[right].T).astype(np.int64)
    return intersections
