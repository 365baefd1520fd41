from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array

from riskloom.errors import NotFittedError
from riskloom.models.detectors import PaymentDetector
from riskloom.models.hybrid import HybridForests
from riskloom.models.isolation_forest import (
    Calibration,
    IsolationForest,
    IsolationTrees,
    sample_rows_per_tree,
)
from riskloom.models.payment_features import PaymentFeatures
from riskloom.models.random_forest import (
    PreparedTrainingData,
    RandomForest,
    build_node_table,
)
from riskloom.models.training_settings import TrainingSettings
from riskloom.models.trees import Trees
from riskloom.operators.sampling import class_counts
from riskloom.queries import models
from riskloom.settings import FOREST_BYTES
from tests.support import collect_column, configured, roc_auc, table, tuples

SMALL_FOREST_SETTINGS = TrainingSettings(trees=6, max_depth=4)


def examples(spark, matrix, labels=None):
    labels = np.zeros(len(matrix), int) if labels is None else labels
    rows = zip(range(len(matrix)), matrix.tolist(), labels.tolist())
    return table(spark, rows, "row_id BIGINT, features ARRAY<DOUBLE>, is_fraud INT")


@pytest.fixture(scope="module")
def learnable(spark):
    rng = np.random.default_rng(13)
    matrix = np.column_stack([rng.normal(size=(800, 3)), np.ones(800)])
    return examples(
        spark, matrix, (matrix[:, 1] + rng.normal(0, 0.3, 800) > 1.2).astype(int)
    )


def group_nodes_by_tree(nodes):
    trees = defaultdict(dict)
    for node in nodes.toArrow().to_pylist():
        trees[node["tree_id"]][node["node_id"]] = node
    return trees


def test_node_table_predictions_match_mllib(spark, learnable):
    df = learnable.select("*", array_to_vector("features").alias("vector"))
    weighted_df = df.selectExpr("*", "1D + 4 * is_fraud AS weight")
    forest = RandomForestClassifier(
        featuresCol="vector",
        labelCol="is_fraud",
        weightCol="weight",
        numTrees=5,
        maxDepth=6,
    ).fit(weighted_df)
    scored_df = Trees(build_node_table(spark, forest), 6).with_mean_leaf_value(
        forest.transform(df), "ours"
    )
    expected, actual = zip(
        *tuples(scored_df.select(vector_to_array("probability")[1], "ours"))
    )
    assert actual == pytest.approx(expected, abs=1e-12)


def test_forest_learns_signal_regardless_of_row_order(learnable):
    model = RandomForest(SMALL_FOREST_SETTINGS).fit(learnable.where("row_id < 600"))
    assert sorted(group_nodes_by_tree(model.trees.nodes)) == list(
        range(SMALL_FOREST_SETTINGS.trees)
    )
    assert sum(model.importances) == pytest.approx(1)
    assert np.argmax(model.importances) == 1 and model.importances[3] == 0
    holdout_df = model.transform(learnable.where("row_id >= 600"))
    assert (
        roc_auc(*zip(*tuples(holdout_df.select("is_fraud", "fraud_probability")))) > 0.9
    )

    refit_model = RandomForest(SMALL_FOREST_SETTINGS).fit(
        learnable.where("row_id < 600").repartition(7)
    )
    assert group_nodes_by_tree(refit_model.trees.nodes) == group_nodes_by_tree(
        model.trees.nodes
    )


def make_training_df(spark, num_rows):
    features = ", ".join(f"hash(id, {i}) / 1e9" for i in range(4))
    df = spark.range(num_rows).selectExpr(
        "id AS row_id", f"array({features}) AS features"
    )
    signal = "features[0] + features[1] + features[2] + features[3]"
    return df.selectExpr("*", f"int({signal} + hash(row_id) / 2e9 > 4) AS is_fraud")


def test_large_table_trees_are_independent_of_partition_count(spark):
    forests = []
    for num_partitions in (3, 40):
        with configured(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            df = make_training_df(spark, 950_000).repartition(num_partitions)
            forests.append(
                group_nodes_by_tree(
                    RandomForest(replace(SMALL_FOREST_SETTINGS, trees=2))
                    .fit(df)
                    .trees.nodes
                )
            )
    assert forests[0] == forests[1] and len(forests[0][0]) > 7


def test_downsampling_keeps_all_minority_class_rows(spark):
    df = make_training_df(spark, 20_000)
    sample_counts = class_counts(
        PreparedTrainingData.of(df, TrainingSettings(most_rows=5_000)).rows
    )
    assert sample_counts[1] == class_counts(df)[1]
    assert sum(sample_counts.values()) == pytest.approx(5_000, rel=0.05)


def test_multi_pass_scoring_of_oversized_forest_matches_single_pass(spark, learnable):
    trees = RandomForest(SMALL_FOREST_SETTINGS).fit(learnable).trees
    single_pass_scores = collect_column(
        trees.with_mean_leaf_value(learnable, "p"), "p", "row_id"
    )
    with configured(spark, {FOREST_BYTES.key: 1}):
        multi_pass_df = Trees(trees.nodes, trees.max_depth).with_mean_leaf_value(
            learnable, "p"
        )
    assert collect_column(multi_pass_df, "p", "row_id") == single_pass_scores


def test_isolation_sample_overlap_matches_independent_sampling(spark):
    num_rows, num_draws = 500_000, 200 * 256
    samples_df = sample_rows_per_tree(
        make_training_df(spark, num_rows), num_rows, 256, TrainingSettings()
    )
    samples = [
        (tree_id, tuple(row))
        for tree_id, row in tuples(samples_df.select("tree_id", "features"))
    ]
    assert len(samples) == len(set(samples)) == num_draws
    expected = num_rows * (1 - (1 - 256 / num_rows) ** 200)
    assert len({row for _, row in samples}) == pytest.approx(expected, abs=250)


def test_duplicates_without_row_id_are_sampled_uniformly(spark):
    df = spark.range(30_000).selectExpr(
        "string(greatest(id, 9999)) AS transaction_id",
        "array(double(id DIV 5000)) AS features",
    )
    samples = tuples(
        sample_rows_per_tree(df, 30_000, 256, TrainingSettings(trees=20)).select(
            "features"
        )
    )
    fractions = np.bincount([int(features[0]) for (features,) in samples]) / (20 * 256)
    assert fractions.sum() == pytest.approx(1) and fractions == pytest.approx(
        [1 / 6] * 6, abs=0.02
    )


def test_batch_scoring_does_not_require_calibration(learnable, monkeypatch):
    monkeypatch.delattr(Calibration, "of")
    outputs_df = (
        HybridForests(list("abcd"), SMALL_FOREST_SETTINGS)
        .fit(learnable)
        .outputs(learnable)
    )
    assert outputs_df.where("raw_anomaly BETWEEN -1 AND 0").count() == 800


@pytest.mark.parametrize("most_rows", [None, 1000])
@pytest.mark.parametrize(("balanced", "probability"), [(True, 0.5), (False, 0.1)])
def test_class_weights_determine_probability_for_constant_features(
    spark, balanced, probability, most_rows
):
    df = examples(spark, np.ones((2000, 2)), (np.arange(2000) < 200).astype(int))
    model = RandomForest(
        replace(SMALL_FOREST_SETTINGS, balance_classes=balanced, most_rows=most_rows)
    ).fit(df)
    assert model.transform(df).first().fraud_probability == pytest.approx(
        probability, abs=0.03
    )


def test_training_without_fraud_predicts_zero_probability(learnable):
    model = RandomForest(replace(SMALL_FOREST_SETTINGS, trees=1)).fit(
        learnable.where("is_fraud = 0")
    )
    assert model.transform(learnable).where("fraud_probability > 0").isEmpty()


def test_isolation_trees_split_until_identical_rows_or_max_depth(spark):
    rng = np.random.default_rng(14)
    base_matrix = np.column_stack([rng.integers(3, size=(60, 2)), np.full(60, 7)])
    matrix = np.vstack([base_matrix, [[1, np.nextafter(1, 2), 7]]])
    trees = group_nodes_by_tree(
        IsolationTrees.grow(examples(spark, matrix), TrainingSettings(trees=30)).nodes
    )

    def check_subtree(tree, node_id, rows, depth):
        node = tree.pop(node_id)
        assert (node["row_count"], node["depth"]) == (len(rows), depth) and len(
            rows
        ) > 0
        assert (node["left_id"] is None) == (depth == 6 or (rows == rows[0]).all())
        if node["left_id"] is not None:
            left_mask = rows[:, node["feature_no"]] <= node["threshold"]
            check_subtree(tree, node["left_id"], rows[left_mask], depth + 1)
            check_subtree(tree, node["right_id"], rows[~left_mask], depth + 1)

    assert sorted(trees) == list(range(30))
    for tree in trees.values():
        check_subtree(tree, 0, matrix, 0)
        assert not tree


def test_isolation_scores_match_reference_and_detect_outlier(spark):
    matrix = np.random.default_rng(15).normal(size=(3000, 4))
    matrix[0] = 9
    df = examples(spark, matrix)
    model = IsolationForest(TrainingSettings(trees=10)).fit(df)
    trees = group_nodes_by_tree(model.trees.nodes).values()

    def average_path_length(n):
        return (
            n - 1 if n <= 2 else 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n
        )

    def path_length(tree, point):
        node = tree[0]
        while node["left_id"] is not None:
            child_key = (
                "left_id"
                if point[node["feature_no"]] <= node["threshold"]
                else "right_id"
            )
            node = tree[node[child_key]]
        return node["depth"] + average_path_length(node["row_count"])

    path_lengths = np.array(
        [np.mean([path_length(tree, point) for tree in trees]) for point in matrix]
    )
    expected = 2 ** (-path_lengths / average_path_length(256))
    raw_scores = collect_column(model.transform(df), "raw_anomaly", "row_id")
    assert raw_scores == pytest.approx(
        np.percentile(expected, 98) - expected, abs=1e-12
    )
    assert raw_scores[0] < np.percentile(raw_scores, 0.5)
    assert (model.calibration().lowest_raw, model.calibration().highest_raw) == (
        min(raw_scores),
        max(raw_scores),
    )


def test_isolation_forest_fits_and_scores_a_single_row(spark):
    df = examples(spark, np.ones((1, 2)))
    assert (
        IsolationForest(SMALL_FOREST_SETTINGS).fit(df).transform(df).first().raw_anomaly
        == 0
    )


def test_card_isolation_forest_nodes_include_feature_names(spark, small_data):
    trees = group_nodes_by_tree(models.isolation_forest_nodes(spark, small_data))
    assert sorted(trees) == list(range(200))
    assert {tree[0]["row_count"] for tree in trees.values()} == {256}
    nodes = [node for tree in trees.values() for node in tree.values()]
    assert all((node["feature"] is None) == (node["left_id"] is None) for node in nodes)
    assert len({node["feature"] for node in nodes} - {None}) == 32


def test_anomaly_score_alone_ranks_fraud_high(spark, small_data):
    scores = models.isolation_scores(spark, small_data).toPandas()
    assert roc_auc(scores.is_fraud, scores.anomaly_score) >= 0.7
    assert (scores.raw_anomaly < 0).mean() == pytest.approx(0.02, abs=0.001)


def test_unfitted_model_cannot_score_or_be_saved(spark, learnable, tmp_path):
    unfitted_model = HybridForests(["a", "b", "c", "d"])
    with pytest.raises(NotFittedError):
        unfitted_model.transform(learnable)
    with pytest.raises(NotFittedError):
        unfitted_model.save(spark, str(tmp_path))
    with pytest.raises(NotFittedError):
        PaymentDetector(PaymentFeatures(), unfitted_model)
