"""Histogram-based random forest training for large tables, using one byte per binned feature.

Rows are binned once, packed into chunks and distributed evenly across blocks. Each task pairs one
size-bounded block with one group of trees and computes histograms for their active nodes. Spark
aggregates the block histograms by tree and selects splits level by level across all trees. Every
tree is therefore trained on a bootstrap sample of all rows, and only splits reach the driver.

If the data fits in a single block, no aggregation is needed and each task trains all levels in one
pass. Both paths produce identical trees, determined only by the rows, their ids and the seed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from riskloom.functions import histograms, vectors
from riskloom.functions.expressions import array, double
from riskloom.functions.histograms import SPLIT, TreeTraversal, ForestParams
from riskloom.functions.randomness import seeded_hash, seeded_uniform
from riskloom.models.training_settings import TrainingSettings
from riskloom.operators.sampling import ClassCounts
from riskloom.runtime import materialize_and_clean_up, materialize, materialize_wide
from riskloom.settings import TRAINING_BLOCK_BYTES

# Approximate sample size per class. The sample is used only for bin edges and feature bundles.
_EDGE_ROWS = 10_000
_CHUNK_ROWS = 16_384
_LOT_BYTES = 4
# Fraction of rows at which a node counts as large. Bounds the bitsets and full histograms per tree.
_CROWD_SHARE = 1 / 128
# Single-level tasks process more trees to amortize the cost of loading their block.
_TREES_PER_TASK = 25
_TREES_PER_LEVEL_TASK = 200
# Limits the histogram data in each shuffled row.
_NODES_PER_ROW = 256

# By default Spark sends Arrow batches of up to 64 MiB to Python, which both sides buffer off-heap.
# Use a lower limit unless the session already configures one.
_TRANSFER_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 4 << 20

_CHUNKS = "cells BINARY, lots BINARY"
_COUNTS = "tree_id BIGINT, first_node BIGINT, counts BINARY"
_SPLITS = "tree_id BIGINT, depth BIGINT, splits BINARY, sides BINARY"
_NODES = """tree_id INT, node_id INT, feature_no INT, threshold DOUBLE, left_id INT, right_id INT,
    gain DOUBLE, value DOUBLE"""

# Sentinel ``first_node`` values for the full histograms of smaller children and of their parents.
_SMALLER_SIDES, _PARENTS = 0, -1


def grow_forest(
    rows: DataFrame,
    counts: ClassCounts,
    class_weights: Sequence[float],
    settings: TrainingSettings,
) -> tuple[DataFrame, np.ndarray]:
    """Train a forest and return its nodes and feature importances.

    A feature's importance is its fraction of each tree's total gain, summed over all trees.
    """
    if settings.bins < 2 or settings.min_leaf_rows < 1 or settings.max_depth < 0:
        raise ValueError("Trees need at least 2 bins, 1 row per leaf and a depth of 0")
    rules = _build_forest_params(rows, counts, np.array(class_weights), settings)
    bin_edges = rules.edges
    num_rows = sum(counts.values())
    spark = rows.sparkSession
    if spark.conf.get(_TRANSFER_KEY, None) is None:
        spark.conf.set(_TRANSFER_KEY, _TRANSFER_BYTES)
    total_bytes = num_rows * (len(bin_edges) * rules.cell_type.itemsize + _LOT_BYTES)
    num_blocks = math.ceil(total_bytes / TRAINING_BLOCK_BYTES.of(spark))
    num_cores = spark.sparkContext.defaultParallelism
    # In both cases, size the job in full waves of tasks so no cores are idle in the last wave.
    if num_blocks == 1:
        num_groups = min(
            num_cores * math.ceil(settings.trees / (num_cores * _TREES_PER_TASK)),
            settings.trees,
        )
    else:
        num_groups = math.ceil(settings.trees / _TREES_PER_LEVEL_TASK)
        # Each tree group reads all rows at every level, so use spare cores for more blocks instead.
        num_blocks = (
            num_cores * math.ceil(num_blocks * num_groups / num_cores) // num_groups
        )
    tree_ids_expr = f"sequence(id, {settings.trees - 1}, {num_groups}) AS tree_ids"
    tree_groups = spark.range(num_groups, numPartitions=num_groups).selectExpr(
        tree_ids_expr
    )

    def train_trees() -> DataFrame:
        chunks = _pack_chunks(rows, rules)
        materialized_chunks = materialize_wide(
            chunks if num_blocks == 1 else chunks.repartition(num_blocks)
        )
        work = materialized_chunks.coalesce(num_blocks).crossJoin(
            tree_groups.hint("shuffle_replicate_nl")
        )
        if num_blocks == 1:
            splits = _find_splits_single_pass(work, rules)
        else:
            splits = _split_by_level(work, rules, settings.trees)
        return _nodes(
            splits.repartition(min(num_cores, settings.trees), "tree_id"), rules
        )

    nodes = materialize_and_clean_up(train_trees)
    gains = np.zeros((settings.trees, len(bin_edges)))
    gain_totals = nodes.where("gain > 0").groupBy("tree_id", "feature_no").sum("gain")
    for tree_id, feature_no, gain in gain_totals.collect():
        gains[tree_id, feature_no] = gain
    gains = gains[gains.any(axis=1)]
    return nodes.drop("gain"), (gains / gains.sum(axis=1, keepdims=True)).sum(axis=0)


def _build_forest_params(
    rows: DataFrame,
    counts: ClassCounts,
    class_weights: np.ndarray,
    settings: TrainingSettings,
) -> ForestParams:
    sample_size = max(_EDGE_ROWS, settings.bins**2)
    fractions = [min(sample_size / counts.get(label, 1), 1.0) for label in (0, 1)]
    random_expr = seeded_uniform(settings.seed, "edges", "row_id")
    sampled_df = rows.where(
        f"{random_expr} < {array(map(double, fractions))}[int(is_fraud)]"
    )
    sample = (
        sampled_df.selectExpr("features", "int(is_fraud) AS label")
        .toArrow()
        .sort_by("label")
    )
    weights = (class_weights / fractions)[sample["label"].to_numpy()]
    matrix = vectors.to_matrix(sample["features"])
    bin_edges = [
        histograms.compute_bin_edges(values, weights, settings.bins)
        for values in matrix.T
    ]
    tree_params = settings.bins, settings.max_depth, settings.min_leaf_rows
    large_node_threshold = math.ceil(sum(counts.values()) * _CROWD_SHARE)
    rules = ForestParams(
        bin_edges, class_weights, *tree_params, settings.seed, large_node_threshold
    )
    cells = rules.cells(matrix, sample["label"].to_numpy()).reshape(matrix.shape)
    return replace(rules, bundles=histograms.bundle_features(cells))


def _pack_chunks(rows: DataFrame, rules: ForestParams) -> DataFrame:
    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_buffer, hash_buffer = b"", b""
        for batch in batches:
            matrix = vectors.to_matrix(batch["features"])
            cell_buffer += rules.cells(matrix, batch["label"].to_numpy()).tobytes()
            hash_buffer += batch["lot"].to_numpy().astype(np.uint32).tobytes()
            if len(hash_buffer) >= _CHUNK_ROWS * _LOT_BYTES:
                yield pa.record_batch({"cells": [cell_buffer], "lots": [hash_buffer]})
                cell_buffer, hash_buffer = b"", b""
        if hash_buffer:
            yield pa.record_batch({"cells": [cell_buffer], "lots": [hash_buffer]})

    bootstrap_hash = f"{seeded_hash(rules.seed, 'bootstrap', 'row_id')} AS lot"
    return rows.selectExpr(
        "features", "int(is_fraud) AS label", bootstrap_hash
    ).mapInArrow(pack_batches, _CHUNKS)


def _find_splits_single_pass(work: DataFrame, rules: ForestParams) -> DataFrame:
    def find_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        block = rules.block(chain([first_batch], batches))
        tree_ids = first_batch["tree_ids"][0].as_py()
        for tree_id, root_counts in zip(
            tree_ids, block.root_counts([*map(rules.multiplier, tree_ids)])
        ):
            traversal = TreeTraversal(block, rules.multiplier(tree_id))
            num_active_nodes = 1
            parent_level = None
            for depth in range(max(rules.max_depth, 1)):
                if parent_level:
                    traversal.descend(parent_level[0])
                level = rules.level(tree_id, depth, num_active_nodes)
                level_counts = (
                    traversal.count_into(*level) if parent_level else root_counts
                )
                splits, child_counts, full_counts = rules.split_level(
                    *level, level_counts, parent_level
                )
                yield histograms.to_record_batch(
                    tree_id=tree_id, depth=depth, splits=splits, sides=child_counts
                )
                parent_level = splits, full_counts
                if not (num_active_nodes := splits["opens"].sum()):
                    break

    return work.mapInArrow(find_splits, _SPLITS)


def _split_by_level(work: DataFrame, rules: ForestParams, trees: int) -> DataFrame:
    sc = work.sparkSession.sparkContext
    active_trees, levels = {tree_id: [] for tree_id in range(trees)}, []
    while active_trees and len(levels) < max(rules.max_depth, 1):
        broadcast_splits = sc.broadcast(active_trees)
        counts = _compute_level_counts(work, rules, broadcast_splits)
        if levels:
            parent_counts = levels[-1].where("length(full_counts) > 0")
            counts = counts.union(
                parent_counts.selectExpr("tree_id", f"{_PARENTS}L", "full_counts")
            )
        counts_by_tree = counts.repartition(sc.defaultParallelism, "tree_id")
        levels.append(
            materialize(_find_level_splits(counts_by_tree, rules, broadcast_splits))
        )
        broadcast_splits.destroy()
        split_rows = levels[-1].select("tree_id", "splits").collect()
        latest_splits = {
            tree_id: np.frombuffer(splits, SPLIT) for tree_id, splits in split_rows
        }
        active_trees = {
            tree_id: [*active_trees[tree_id], splits]
            for tree_id, splits in latest_splits.items()
            if splits["opens"].any()
        }
    return reduce(DataFrame.union, levels).drop("full_counts")


def _compute_level_counts(
    work: DataFrame, rules: ForestParams, broadcast_splits: Broadcast
) -> DataFrame:
    """Compute per-block histograms for the active nodes.

    ``broadcast_splits`` maps each tree id to its existing splits, by level.
    """

    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        block = rules.block(chain([first_batch], batches))
        tree_ids = sorted(
            broadcast_splits.value.keys() & first_batch["tree_ids"][0].as_py()
        )
        multipliers = [*map(rules.multiplier, tree_ids)]
        root_counts = block.root_counts(multipliers)
        for tree_id, multiplier in zip(tree_ids, multipliers):
            prev_splits = broadcast_splits.value[tree_id]
            num_active_nodes = prev_splits[-1]["opens"].sum() if prev_splits else 1
            counts, candidate_features = rules.level(
                tree_id, len(prev_splits), num_active_nodes
            )
            if prev_splits:
                full_counts = histograms.compute_level_histograms(
                    block, multiplier, prev_splits, counts, candidate_features
                )
            else:
                full_counts = next(root_counts)
            payloads = {_SMALLER_SIDES: full_counts.astype(np.int32)}
            for first_node in range(1, num_active_nodes + 1, _NODES_PER_ROW):
                payloads[first_node] = histograms.pack_counts(
                    counts[:, first_node : first_node + _NODES_PER_ROW]
                )
            for first_node, payload in payloads.items():
                yield histograms.to_record_batch(
                    tree_id=tree_id, first_node=first_node, counts=payload
                )

    return work.mapInArrow(compute_histograms, _COUNTS)


def _find_level_splits(
    block_counts: DataFrame, rules: ForestParams, broadcast_splits: Broadcast
) -> DataFrame:
    """Select each tree's next splits, aggregating its block histograms incrementally."""

    def find_splits(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tree_id = key[0].as_py()
        prev_splits = broadcast_splits.value[tree_id]
        full_counts = {_SMALLER_SIDES: 0, _PARENTS: np.zeros(0, np.int64)}
        num_active_nodes = prev_splits[-1]["opens"].sum() if prev_splits else 1
        counts, candidate_features = rules.level(
            tree_id, len(prev_splits), num_active_nodes
        )
        for batch in batches:
            for first_node, payload in zip(
                batch["first_node"].to_pylist(), batch["counts"]
            ):
                payload = np.frombuffer(payload.as_buffer(), np.uint8)
                if first_node == _PARENTS:
                    full_counts[first_node] = payload.view(np.int64).copy()
                elif first_node == _SMALLER_SIDES:
                    full_counts[first_node] += payload.view(np.int32).astype(np.int64)
                else:
                    counts_slice = counts[:, first_node : first_node + _NODES_PER_ROW]
                    counts_slice += histograms.unpack_counts(
                        payload, counts_slice.shape
                    )
        parent_level = (prev_splits[-1], full_counts[_PARENTS]) if prev_splits else None
        splits, child_counts, retained_counts = rules.split_level(
            counts, candidate_features, full_counts[_SMALLER_SIDES], parent_level
        )
        yield histograms.to_record_batch(
            tree_id=tree_id,
            depth=len(prev_splits),
            splits=splits,
            sides=child_counts,
            full_counts=retained_counts,
        )

    return block_counts.groupBy("tree_id").applyInArrow(
        find_splits, f"{_SPLITS}, full_counts BINARY"
    )


def _nodes(splits: DataFrame, rules: ForestParams) -> DataFrame:
    def build_tree_nodes(levels: pa.Table) -> pa.Table:
        levels = levels.sort_by("depth")
        split_bytes, child_count_bytes = (
            b"".join(levels[name].to_pylist()) for name in ("splits", "sides")
        )
        nodes = rules.nodes(
            np.frombuffer(split_bytes, SPLIT),
            np.frombuffer(child_count_bytes, np.int64).reshape(-1, 2, 2),
        )
        tree_ids = np.full(
            len(nodes["node_id"]), levels["tree_id"][0].as_py(), np.int32
        )
        return pa.table({"tree_id": tree_ids, **nodes})

    return splits.groupBy("tree_id").applyInArrow(build_tree_nodes, _NODES)
