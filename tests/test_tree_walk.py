"""Test batch inference with tree ensembles. All trees and rows are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from riskloom.functions.vectors import add_leaf_values, threshold_bitsets, compile_trees
from riskloom.models.trees import Trees


def random_trees(rng, num_trees, max_depth, num_thresholds):
    nodes = []

    def build_subtree(remaining_depth):
        node_id = len(nodes)
        nodes.append((0, rng.random(), node_id, node_id))
        if remaining_depth and rng.random() < 0.8:
            split = rng.integers(5), float(rng.integers(num_thresholds))
            nodes[node_id] = (
                *split,
                build_subtree(remaining_depth - 1),
                build_subtree(remaining_depth - 1),
            )
        return node_id

    roots = np.array([build_subtree(max_depth) for _ in range(num_trees)])
    feature, threshold_or_value, left, right = map(np.array, zip(*nodes))
    return {
        "depth": max_depth,
        "roots": roots,
        "feature": feature.astype(np.int16),
        "number": threshold_or_value,
        "children": np.column_stack([left, right]).astype(np.int32).ravel(),
    }


def leaf_value(trees, node, row):
    while trees["children"][2 * node] != node:
        node = trees["children"][
            2 * node + (row[trees["feature"][node]] > trees["number"][node])
        ]
    return trees["number"][node]


@pytest.mark.parametrize(("rows", "values"), [(1, 6), (70, 6), (5_003, 900)])
@pytest.mark.parametrize("depth", [0, 3, 8, 12])
def test_vectorized_traversal_matches_naive_traversal(depth, rows, values):
    rng = np.random.default_rng(32)
    trees = random_trees(rng, 20, depth, values)
    matrix = rng.integers(values + 1, size=(rows, 5)).astype(float)
    expected = np.ones(rows)
    for root in trees["roots"]:
        expected += [leaf_value(trees, root, row) for row in matrix]
    assert np.array_equal(
        add_leaf_values(np.ones(rows), matrix, compile_trees(trees)), expected
    )


def test_compile_trees_deduplicates_shared_splits():
    compiled = compile_trees(random_trees(np.random.default_rng(33), 50, 8, 6))
    assert (
        sum(np.isfinite(thresholds).sum() for _, thresholds in compiled["tests"])
        == 5 * 6
    )


def test_mean_leaf_value_includes_every_tree_in_large_ensemble(spark):
    null_exprs = (
        f"int(NULL) AS {name}"
        for name in ("feature_no", "threshold", "left_id", "right_id")
    )
    nodes_df = spark.range(901).selectExpr(
        "int(id) tree_id", "0 node_id", "double(id) value", *null_exprs
    )
    features_df = spark.sql("SELECT array(1D) AS features")
    assert (
        Trees(nodes_df, 2).with_mean_leaf_value(features_df, "mean").first()["mean"]
        == 450
    )


def test_deep_nodes_are_packed_into_64_bits_and_route_non_finite_values():
    rng = np.random.default_rng(34)
    trees = random_trees(rng, 10, 13, 4)
    compiled = compile_trees(trees)
    assert compiled["words"].nbytes == 8 * len(trees["number"])
    values = [
        np.nan,
        -np.inf,
        np.inf,
        -0.0,
        1,
        np.nextafter(1, 2),
        np.nextafter(3, 2),
        3,
    ]
    matrix = rng.choice(values, size=(400, 5))
    expected = np.zeros(400)
    for root in trees["roots"]:
        expected += [leaf_value(trees, root, row) for row in matrix]
    assert np.array_equal(add_leaf_values(np.zeros(400), matrix, compiled), expected)


@pytest.mark.parametrize("rows", [1, 64, 1_003])
def test_threshold_bitsets_avoids_pairwise_comparison_for_many_thresholds(
    monkeypatch, rows
):
    rng = np.random.default_rng(35)
    thresholds = np.unique([-np.inf, 0, np.inf, *rng.normal(size=400)])
    values = rng.choice(
        [*thresholds[::20], np.nan, np.inf, -0.0, *rng.normal(size=20)], rows
    )
    expected = np.packbits(values > thresholds[:, None], axis=1)
    monkeypatch.delattr(np, "packbits")
    assert np.array_equal(threshold_bitsets(values, thresholds), expected)
