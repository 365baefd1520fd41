"""Tests for the binned random forest used on large tables. All data is synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier

from riskloom.functions.histograms import (
    BootstrapSample,
    ForestParams,
    compute_bin_edges,
)
from riskloom.functions.randomness import seeded_hash
from riskloom.models import binned_forest
from riskloom.models.binned_forest import grow_forest
from riskloom.models.random_forest import RandomForest
from riskloom.models.training_settings import TrainingSettings
from riskloom.operators.sampling import class_counts
from riskloom.settings import TRAINING_BLOCK_BYTES
from tests.support import collect_column, configured, roc_auc, tuples
from tests.test_forests import group_nodes_by_tree, examples, make_training_df


def test_large_table_trees_are_independent_of_block_count(spark, monkeypatch):
    monkeypatch.setattr(RandomForestClassifier, "_fit", None)
    forest = RandomForest(TrainingSettings(trees=3, max_depth=11))
    df = make_training_df(spark, 125_000)
    noisy_df = df.where("row_id < 120000").selectExpr(
        "row_id", "features", "IF(row_id % 50 = 0, 1, is_fraud) AS is_fraud"
    )
    model = forest.fit(noisy_df)
    with configured(spark, {TRAINING_BLOCK_BYTES.key: 400_000}):
        multi_block_model = forest.fit(noisy_df.repartition(7))
    assert group_nodes_by_tree(multi_block_model.trees.nodes) == group_nodes_by_tree(
        model.trees.nodes
    )
    assert multi_block_model.importances == model.importances
    holdout_df = model.transform(df.where("row_id >= 120000"))
    assert (
        roc_auc(*zip(*tuples(holdout_df.select("is_fraud", "fraud_probability"))))
        > 0.97
    )


def test_level_with_many_trees_runs_in_one_task_wave(spark, monkeypatch):
    split_by_level = binned_forest._split_by_level
    task_counts = []

    def record_task_count(work_df, *args):
        task_counts.append(work_df.rdd.getNumPartitions())
        return split_by_level(work_df, *args)

    monkeypatch.setattr(binned_forest, "_split_by_level", record_task_count)
    # The filter leaves the trailing partitions empty, so their block is empty too.
    df = make_training_df(spark, 20_000).where("row_id < 5000")
    forest_args = (
        df,
        class_counts(df),
        [1.0, 9.0],
        TrainingSettings(trees=50, max_depth=4),
    )
    nodes, _ = grow_forest(*forest_args)
    with configured(spark, {TRAINING_BLOCK_BYTES.key: 20_000}):
        multi_block_nodes, _ = grow_forest(*forest_args)
    assert group_nodes_by_tree(multi_block_nodes) == group_nodes_by_tree(nodes)
    assert len(task_counts) == 1 and task_counts[0] <= max(
        spark.sparkContext.defaultParallelism, 2
    )


@pytest.mark.parametrize("bins", [8, 200])
def test_splits_leaves_and_importances_match_reference(spark, bins):
    rng = np.random.default_rng(21)
    matrix = rng.integers(8, size=(600, 2)).astype(float)
    labels = (matrix.sum(axis=1) + rng.normal(0, 2, 600) > 10).astype(int)
    df = examples(spark, matrix, labels)
    weights = np.array([0.6, 3.0])
    settings = TrainingSettings(trees=4, max_depth=5, min_leaf_rows=9, bins=bins)
    nodes, importances = grow_forest(df, class_counts(df), weights, settings)
    hash_expr = f"{seeded_hash(settings.seed, 'bootstrap', 'row_id')} AS lot"
    row_hashes = np.array(
        collect_column(df.selectExpr("row_id", hash_expr), "lot", "row_id")
    ).astype(np.uint32)
    params = ForestParams(
        [], weights, bins, settings.max_depth, settings.min_leaf_rows, settings.seed
    )

    def weighted_fraud_rate(indices):
        return np.average(labels[indices], weights=weights[labels[indices]])

    def impurity(indices):
        return (
            2
            * weighted_fraud_rate(indices)
            * (1 - weighted_fraud_rate(indices))
            * weights[labels[indices]].sum()
        )

    def split_rows(indices, feature, threshold):
        left_mask = matrix[indices, feature] <= threshold
        return indices[left_mask], indices[~left_mask]

    def check_subtree(tree, node_id, indices, depth):
        node = tree.pop(node_id)
        assert (
            node["value"] == pytest.approx(weighted_fraud_rate(indices))
            and len(indices) >= 9
            and depth <= 5
        )
        if node["left_id"] is None:
            return np.zeros(2)
        left, right = split_rows(indices, node["feature_no"], node["threshold"])
        candidates = (
            split_rows(indices, feature, value)
            for feature in (0, 1)
            for value in range(7)
        )
        min_impurity = min(
            sum(map(impurity, children))
            for children in candidates
            if min(map(len, children)) >= 9
        )
        assert impurity(left) + impurity(right) == pytest.approx(min_impurity)
        gains = np.eye(2)[node["feature_no"]] * (impurity(indices) - min_impurity)
        gains += check_subtree(tree, node["left_id"], left, depth + 1)
        return gains + check_subtree(tree, node["right_id"], right, depth + 1)

    expected = np.zeros(2)
    for tree_id, tree in group_nodes_by_tree(nodes).items():
        assert sorted(tree) == list(range(len(tree))) and len(tree) > 7
        bootstrap = BootstrapSample(
            np.zeros(600), row_hashes, params.multiplier(tree_id)
        )
        gains = check_subtree(tree, 0, bootstrap.starts.repeat(bootstrap.draws), 0)
        expected += gains / gains.sum()
        assert not tree
    assert importances == pytest.approx(expected) and expected.sum() == pytest.approx(4)


def test_bootstrap_samples_are_full_size_and_uncorrelated():
    row_hashes = np.random.default_rng(22).integers(
        2**32, size=100_000, dtype=np.uint32
    )
    params = ForestParams([], np.ones(2), 32, 15, 2, 42)
    draws = np.zeros((200, len(row_hashes)), np.uint8)
    for tree_id, tree_draws in enumerate(draws):
        bootstrap = BootstrapSample(
            np.zeros(len(row_hashes)), row_hashes, params.multiplier(tree_id)
        )
        tree_draws[bootstrap.starts] = bootstrap.draws
    assert draws.mean(axis=1) == pytest.approx(1, abs=0.02)
    assert (draws == 0).mean(axis=1) == pytest.approx(1 / np.e, abs=0.01)
    assert np.abs(np.corrcoef(draws) - np.eye(200)).max() < 0.02


def test_bin_edges_use_weighted_quantiles_or_one_bin_per_distinct_value():
    assert compute_bin_edges(np.array([3.0, 1, 1, 1, 2]), np.ones(5), 4).tolist() == [
        1.5,
        2.5,
    ]
    assert compute_bin_edges(np.arange(100.0), np.ones(100), 4).tolist() == [
        24.5,
        49.5,
        74.5,
    ]
    assert compute_bin_edges(
        np.arange(6.0), np.array([5, 1, 1, 1, 1, 1]), 2
    ).tolist() == [0.5]


@pytest.mark.parametrize(
    ("features", "label", "depth", "value"),
    [
        ("array(1D, 2D)", "row_id % 2", 3, 0.75),
        ("features", "0", 3, 0),
        ("features", "features[0] > 0", 0, 0.75),
    ],
)
def test_unsplittable_tree_is_a_single_leaf(spark, features, label, depth, value):
    columns = "row_id", f"{features} AS features", f"int({label}) AS is_fraud"
    df = make_training_df(spark, 20_000).selectExpr(*columns)
    settings = TrainingSettings(trees=1, max_depth=depth)
    nodes, importances = grow_forest(df, class_counts(df), [1.0, 3.0], settings)
    (leaf,) = nodes.collect()
    assert leaf.left_id is None and leaf.value == pytest.approx(value, abs=0.02)
    assert not importances.any()


def test_large_partition_is_split_across_blocks_and_loaded_once_per_level(
    spark, monkeypatch
):
    split_by_level = binned_forest._split_by_level
    rows_per_task = []

    def record_row_counts(work_df, *args):
        chunks_df = work_df.selectExpr(
            "spark_partition_id() AS task", "length(lots) DIV 4 AS size"
        )
        rows_per_task.extend(
            size for _, size in chunks_df.groupBy("task").sum("size").collect()
        )
        return split_by_level(work_df, *args)

    monkeypatch.setattr(binned_forest, "_split_by_level", record_row_counts)
    df = make_training_df(spark, 80_000).coalesce(1)
    with configured(spark, {TRAINING_BLOCK_BYTES.key: 200_000}):
        grow_forest(
            df, class_counts(df), [1.0, 9.0], TrainingSettings(trees=4, max_depth=1)
        )
    assert sum(rows_per_task) == 80_000 and max(rows_per_task) <= 40_000


def test_default_size_forest_loads_each_row_once_per_level(spark, monkeypatch):
    split_by_level = binned_forest._split_by_level
    row_counts = []

    def record_row_count(work_df, *args):
        row_counts.append(work_df.selectExpr("sum(length(lots) DIV 4)").first()[0])
        return split_by_level(work_df, *args)

    monkeypatch.setattr(binned_forest, "_split_by_level", record_row_count)
    df = make_training_df(spark, 5_000)
    with configured(spark, {TRAINING_BLOCK_BYTES.key: 20_000}):
        nodes, _ = grow_forest(
            df, class_counts(df), [1.0, 9.0], TrainingSettings(max_depth=1)
        )
    assert row_counts == [5_000] and len(group_nodes_by_tree(nodes)) == 200
