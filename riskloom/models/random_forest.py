"""Random forest for supervised fraud classification.

Small datasets are trained with MLlib. On large ones, where MLlib's cost per row and tree is too
high, :mod:`riskloom.models.binned_forest` applies the same algorithm.

Training data needs a unique ``row_id``, a ``features`` array and the ``is_fraud`` label.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskloom.functions.expressions import add_columns, array, double, alias_expressions
from riskloom.functions.randomness import seeded_uniform
from riskloom.models.binned_forest import grow_forest
from riskloom.models.stages import BaseEstimator
from riskloom.models.training_settings import DEFAULT_TRAINING, TrainingSettings
from riskloom.models.trees import Trees
from riskloom.operators.evaluation import FRAUD_METRICS, outcome_counts
from riskloom.operators.sampling import class_counts
from riskloom.runtime import run_concurrently, materialize, new_output_path
from riskloom.sources.folders import (
    read_completed_parquet,
    read_settings,
    write_settings,
)
from riskloom.storage import HadoopPath

_SMALL_TABLE_ROWS = 100_000

# With MLlib, trees are trained in subforests. Each uses all rows, so their union is a standard
# random forest. MLlib caches several values per row and tree, so small subforests keep that cache
# close to the size of the features. It also shuffles a histogram per node and partition, so the
# partition count is kept low. Subforests are determined by the tree count; the session only
# controls how many are trained concurrently, which does not affect the result.
_TREES_PER_GROVE = 25
_PARTITIONS = 2

_BINARY_LABEL = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_SAVED_NODES = """treeID INT, nodeData STRUCT<id: INT, impurityStats: ARRAY<DOUBLE>,
    leftChild: INT, rightChild: INT,
    split: STRUCT<featureIndex: INT, leftCategoriesOrThreshold: ARRAY<DOUBLE>>>"""


class _JavaForestModel(RandomForestClassificationModel):
    # PySpark reads this attribute when listing a model's params, which builds a Python wrapper
    # for every tree and takes seconds per forest. Override it, since the wrappers are unused.
    trees = ()


class _JavaForestClassifier(RandomForestClassifier):
    def _create_model(self, java_model: object) -> _JavaForestModel:
        return _JavaForestModel(java_model)


@dataclass(frozen=True)
class PreparedTrainingData:
    """Training data prepared once and shared by all forests trained on subsets of it.

    MLlib's bootstrap sampling depends on partitioning and row order, so a ``small`` dataset is
    partitioned and sorted by ``row_id``, then materialized. A large one is left as is. ``shares``
    holds the sampling fraction of each class.
    """

    rows: DataFrame
    small: bool
    shares: Sequence[float]

    @classmethod
    def of(
        cls, rows: DataFrame, settings: TrainingSettings = DEFAULT_TRAINING
    ) -> PreparedTrainingData:
        """Prepare up to about ``settings.most_rows`` rows, keeping any ``split`` and ``fold``."""
        counts = class_counts(rows)
        total_rows = sum(counts.values())
        sample_size = min(settings.most_rows or total_rows, total_rows)
        fractions = [1.0, 1.0]
        if sample_size < total_rows:
            quotas = (
                max(sample_size / 2, sample_size - counts.get(1 - label, 0))
                for label in (0, 1)
            )
            fractions = [
                min(quota / counts.get(label, 1), 1)
                for label, quota in enumerate(quotas)
            ]
            rand_sql = seeded_uniform(settings.seed, "training", "row_id")
            rows = rows.where(f"{rand_sql} < {array(map(double, fractions))}[is_fraud]")
        if sample_size > _SMALL_TABLE_ROWS:
            return cls(rows, False, fractions)
        sorted_df = rows.repartition(_PARTITIONS, "row_id").sortWithinPartitions(
            "row_id"
        )
        split_cols = [name for name in ("split", "fold") if name in rows.columns]
        vectors = array_to_vector("features").alias("features")
        return cls(
            materialize(sorted_df.select(vectors, "is_fraud", *split_cols)),
            True,
            fractions,
        )

    def where(self, condition: str) -> PreparedTrainingData:
        return replace(self, rows=self.rows.where(condition))

    def at_once(self, subforests_per_job: int = 1) -> int:
        """Return the number of concurrent training jobs needed to saturate the session's cores."""
        if not self.small:
            # One forest saturates the cores; a second uses the idle time between its stages.
            return 2
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        return math.ceil(2 * cores / (_PARTITIONS * subforests_per_job))


class RandomForest(BaseEstimator):
    """Fits bootstrapped trees using Gini impurity and sqrt(feature count) candidates per split."""

    def __init__(self, settings: TrainingSettings = DEFAULT_TRAINING) -> None:
        super().__init__()
        self.settings = settings
        self.groves = math.ceil(settings.trees / _TREES_PER_GROVE)

    def _fit(self, dataset: DataFrame) -> RandomForestModel:
        return self.fit_arranged(PreparedTrainingData.of(dataset, self.settings))

    def fit_arranged(self, prepared: PreparedTrainingData) -> RandomForestModel:
        """Fit on prepared training data without materializing it again."""
        settings = self.settings
        counts = class_counts(prepared.rows)
        if not counts:
            raise ValueError("There are no rows to train on")
        if settings.balance_classes:
            total = sum(counts.values())
            weights = [
                total / (len(counts) * counts.get(label, total)) for label in (0, 1)
            ]
        else:
            weights = [1 / fraction for fraction in prepared.shares]
        if prepared.small:
            nodes, gains = self._grow_groves(prepared, weights)
        else:
            nodes, gains = grow_forest(prepared.rows, counts, weights, settings)
        importances = gains / gains.sum() if gains.any() else gains
        return RandomForestModel(Trees(nodes, settings.max_depth), importances.tolist())

    def _grow_groves(
        self, prepared: PreparedTrainingData, class_weights: Sequence[float]
    ) -> tuple[DataFrame, np.ndarray]:
        weight_sql = f"{array(map(double, class_weights))}[int(is_fraud)]"
        # Single-precision weights sum exactly, regardless of task completion order.
        train_df = prepared.rows.select(
            "features",
            expr("double(is_fraud)").alias("label", metadata=_BINARY_LABEL),
            expr(f"double(float({weight_sql})) AS weight"),
        )
        tree_groups = np.array_split(np.arange(self.settings.trees), self.groves)
        subforests = run_concurrently(
            train_df.sparkSession,
            *(partial(self._grow, train_df, tree_ids) for tree_ids in tree_groups),
            at_most=prepared.at_once(),
        )
        nodes = reduce(
            DataFrame.union, (subforest_nodes for subforest_nodes, _ in subforests)
        )
        return nodes, sum(subforest_gains for _, subforest_gains in subforests)

    def _grow(
        self, train_df: DataFrame, tree_ids: np.ndarray
    ) -> tuple[DataFrame, np.ndarray]:
        seeds = np.random.SeedSequence([self.settings.seed, int(tree_ids[0])])
        subforest = _JavaForestClassifier(
            weightCol="weight",
            numTrees=len(tree_ids),
            maxDepth=self.settings.max_depth,
            maxBins=self.settings.bins,
            minInstancesPerNode=self.settings.min_leaf_rows,
            featureSubsetStrategy="sqrt",
            cacheNodeIds=True,
            seed=int(seeds.generate_state(1)[0]),
        ).fit(train_df)
        nodes = build_node_table(
            train_df.sparkSession, subforest, first_tree=int(tree_ids[0])
        )
        return nodes, subforest.featureImportances.toArray() * len(tree_ids)


class RandomForestModel(Model):
    """Adds ``fraud_probability``, the leaf's weighted fraud rate averaged across all trees."""

    def __init__(self, trees: Trees, importances: Sequence[float]) -> None:
        super().__init__()
        self.trees = trees
        self.importances = list(importances)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.trees.with_mean_leaf_value(dataset, "fraud_probability")

    def save(self, spark: SparkSession, path: str) -> None:
        self.trees.nodes.write.parquet(f"{path}/nodes")
        metadata = {"max_depth": self.trees.max_depth, "importances": self.importances}
        write_settings(spark, f"{path}/forest.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RandomForestModel:
        metadata = read_settings(spark, f"{path}/forest.json")
        nodes = read_completed_parquet(spark, f"{path}/nodes")
        return cls(Trees(nodes, metadata["max_depth"]), metadata["importances"])


def build_node_table(
    spark: SparkSession, forest: RandomForestClassificationModel, first_tree: int = 0
) -> DataFrame:
    """Convert an MLlib forest to a :class:`Trees` node table by saving it and reading it back.

    Vectorized traversal of the node table is several times faster than MLlib's row-wise scoring.
    """
    path = new_output_path(spark, "grove")
    forest.save(path)
    saved = (
        spark.read.schema(_SAVED_NODES)
        .parquet(f"{path}/data")
        .select("treeID", "nodeData.*")
    )
    columns = {
        "tree_id": f"treeID + {first_tree}",
        "node_id": "id",
        "feature_no": "nullif(split.featureIndex, -1)",
        "threshold": "get(split.leftCategoriesOrThreshold, 0)",
        "left_id": "nullif(leftChild, -1)",
        "right_id": "nullif(rightChild, -1)",
        "value": "coalesce(try_divide(impurityStats[1], impurityStats[0] + impurityStats[1]), 0D)",
    }
    nodes = materialize(saved.select(*alias_expressions(columns)))
    HadoopPath(spark, path).discard()
    return nodes


def cross_validate(
    rows: DataFrame,
    settings: TrainingSettings = DEFAULT_TRAINING,
    first_fold_scores: DataFrame | None = None,
    prepared: PreparedTrainingData | None = None,
) -> DataFrame:
    """Run k-fold cross-validation of the random forest using the ``fold`` column.

    Returns each fold's confusion matrix counts and fraud F1, plus the mean and population standard
    deviation of F1. If out-of-fold scores already exist for fold 0, pass them as
    ``first_fold_scores`` to skip training its forest. All folds share one ``prepared`` dataset.
    """
    spark = rows.sparkSession
    forest = RandomForest(settings)
    prepared = prepared or PreparedTrainingData.of(rows, settings)
    remaining = range(0 if first_fold_scores is None else 1, settings.folds)
    parallelism = prepared.at_once(forest.groves)

    def count_outcomes(fold: int, scored: DataFrame) -> DataFrame:
        return materialize(outcome_counts(scored).selectExpr(f"{fold} AS fold", "*"))

    def evaluate_fold(fold: int) -> DataFrame:
        model = forest.fit_arranged(prepared.where(f"fold <> {fold}"))
        return count_outcomes(fold, model.transform(rows.where(f"fold = {fold}")))

    fold_counts = (
        [] if first_fold_scores is None else [count_outcomes(0, first_fold_scores)]
    )
    fold_counts += run_concurrently(
        spark, *(partial(evaluate_fold, n) for n in remaining), at_most=parallelism
    )
    metrics = add_columns(
        reduce(DataFrame.union, fold_counts), {"f1": FRAUD_METRICS["f1"]}
    )
    aggs = {
        "folds": "collect_list(struct(*))",
        "mean_f1": "avg(f1)",
        "std_f1": "stddev_pop(f1)",
    }
    return metrics.agg(*alias_expressions(aggs)).selectExpr(
        "inline(sort_array(folds))", "mean_f1", "std_f1"
    )
