"""Isolation forest for unsupervised anomaly detection (Liu, Ting and Zhou, ICDM 2008).

Training data needs a ``features`` array and either a unique ``row_id`` or a ``transaction_id``
that may contain duplicates. Labels are never read.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from riskloom.functions import vectors
from riskloom.functions.expressions import add_columns, array, double, text
from riskloom.functions.randomness import seeded_uniform
from riskloom.models.stages import BaseEstimator
from riskloom.models.training_settings import DEFAULT_TRAINING, TrainingSettings
from riskloom.models.trees import Trees
from riskloom.operators.quantiles import order_statistics
from riskloom.operators.sampling import sample_by_key, sample_rows
from riskloom.runtime import materialize
from riskloom.sources.folders import (
    read_completed_parquet,
    read_settings,
    write_settings,
)

# The algorithm fits each tree on a subsample of this size, no matter how large the dataset is.
ROWS_PER_TREE = 256
EULER_CONSTANT = 0.5772156649

_NODES_ARROW_SCHEMA = pa.schema(
    {
        "tree_id": pa.int32(),
        "node_id": pa.int32(),
        "depth": pa.int32(),
        "feature_no": pa.int32(),
        "threshold": pa.float64(),
        "left_id": pa.int32(),
        "right_id": pa.int32(),
        "row_count": pa.int32(),
    }
)
_NODES_DDL = """tree_id INT, node_id INT, depth INT, feature_no INT, threshold DOUBLE,
    left_id INT, right_id INT, row_count INT"""


def expected_path_length(n_rows: str) -> str:
    """Return a SQL expression for the average path length to isolate one of ``n_rows`` rows."""
    return f"""CASE
        WHEN {n_rows} <= 2 THEN {n_rows} - 1D
        ELSE 2 * (ln({n_rows} - 1) + {double(EULER_CONSTANT)}) - 2 * ({n_rows} - 1) / {n_rows}
    END"""


@dataclass(frozen=True)
class IsolationTrees:
    """Fitted trees. A leaf's value is its depth plus the expected path length for its row count."""

    nodes: DataFrame
    rows_per_tree: int

    @classmethod
    def grow(
        cls, df: DataFrame, settings: TrainingSettings = DEFAULT_TRAINING
    ) -> IsolationTrees:
        """Subsample the full dataset for each tree and fit the trees in parallel."""
        total_rows = df.count()
        if not total_rows:
            raise ValueError("There are no rows to train on")
        rows_per_tree = min(ROWS_PER_TREE, total_rows)
        max_depth = math.ceil(math.log2(rows_per_tree))
        seed = settings.seed

        def fit_tree(sample: pa.Table) -> pa.Table:
            tree_id = sample["tree_id"][0].as_py()
            matrix = vectors.to_matrix(sample["features"])
            nodes = vectors.grow_isolation_tree(matrix, max_depth, [seed, tree_id])
            return pa.Table.from_pylist(
                [{"tree_id": tree_id, **node} for node in nodes], _NODES_ARROW_SCHEMA
            )

        samples = sample_rows_per_tree(df, total_rows, rows_per_tree, settings)
        nodes = samples.groupBy("tree_id").applyInArrow(fit_tree, _NODES_DDL)
        path_length = {"value": f"depth + {expected_path_length('row_count')}"}
        return cls(materialize(add_columns(nodes, path_length)), rows_per_tree)

    def with_score(
        self, df: DataFrame, output_col: str = "isolation_score"
    ) -> DataFrame:
        """Add an anomaly score in (0, 1]. Shorter average path lengths give higher scores."""
        normalizer = f"greatest({expected_path_length(str(self.rows_per_tree))}, 1D)"
        path_lengths = self._trees.with_mean_leaf_value(df, output_col)
        return add_columns(
            path_lengths, {output_col: f"pow(0.5D, {output_col} / {normalizer})"}
        )

    @cached_property
    def _trees(self) -> Trees:
        return Trees(self.nodes, math.ceil(math.log2(self.rows_per_tree)))

    def named_nodes(self, feature_columns: Sequence[str]) -> DataFrame:
        """Return the node table for inspection, with feature indices replaced by names."""
        feature_sql = f"get({array(map(text, feature_columns))}, feature_no) AS feature"
        columns = [
            feature_sql if name == "feature_no" else name
            for name in _NODES_ARROW_SCHEMA.names
        ]
        return self.nodes.selectExpr(*columns)


@dataclass(frozen=True)
class Calibration:
    """Isolation score threshold for anomalies, and the training data's ``raw_anomaly`` range."""

    offset: float
    lowest_raw: float
    highest_raw: float

    @classmethod
    def of(cls, scored: DataFrame, contamination: float) -> Calibration:
        """Calibrate the offset to the ``1 - contamination`` quantile of ``isolation_score``."""
        position = f"({double(1 - contamination)} * (value_count - 1))"
        min_max_aggs = {
            "highest": "max(isolation_score)",
            "lowest": "min(isolation_score)",
        }
        stats = order_statistics(
            scored,
            "isolation_score",
            {"cut": f"floor({position})"},
            aggregates=min_max_aggs,
        )
        offset, max_score, min_score = stats.selectExpr(
            f"cut_at + (cut_next - cut_at) * ({position} - floor({position}))",
            *min_max_aggs,
        ).first()
        return cls(offset, offset - max_score, offset - min_score)

    def with_raw_anomaly(self, scored: DataFrame) -> DataFrame:
        """Add ``raw_anomaly``. Lower is more anomalous, and negative values mark anomalies."""
        return add_columns(
            scored, {"raw_anomaly": f"{double(self.offset)} - isolation_score"}
        )


class IsolationForest(BaseEstimator):
    """Fits an isolation forest. Calibration runs lazily over the full training set."""

    def __init__(self, settings: TrainingSettings = DEFAULT_TRAINING) -> None:
        super().__init__()
        self.settings = settings

    def _fit(self, dataset: DataFrame) -> IsolationForestModel:
        trees = IsolationTrees.grow(dataset, self.settings)
        return IsolationForestModel(
            trees, lambda: self._calibrate(trees, dataset, keep=())[0]
        )

    def fit_transform(
        self, df: DataFrame, keep: Sequence[str]
    ) -> tuple[IsolationForestModel, DataFrame]:
        """Return the fitted model and the ``keep`` columns with scores reused from calibration."""
        trees = IsolationTrees.grow(df, self.settings)
        calibration, scored = self._calibrate(trees, df, keep)
        model = IsolationForestModel(trees, lambda: calibration)
        return model, calibration.with_raw_anomaly(scored)

    def _calibrate(
        self, trees: IsolationTrees, df: DataFrame, keep: Sequence[str]
    ) -> tuple[Calibration, DataFrame]:
        scored = materialize(trees.with_score(df).select(*keep, "isolation_score"))
        return Calibration.of(scored, self.settings.contamination), scored


class IsolationForestModel(Model):
    """Adds ``isolation_score`` and ``raw_anomaly``."""

    def __init__(
        self, trees: IsolationTrees, calibrate: Callable[[], Calibration]
    ) -> None:
        super().__init__()
        self.trees = trees
        self.calibration = cache(calibrate)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.calibration().with_raw_anomaly(self.trees.with_score(dataset))

    def save(self, spark: SparkSession, path: str) -> None:
        self.trees.nodes.write.parquet(f"{path}/nodes")
        metadata = {
            "rows_per_tree": self.trees.rows_per_tree,
            **asdict(self.calibration()),
        }
        write_settings(spark, f"{path}/forest.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> IsolationForestModel:
        metadata = read_settings(spark, f"{path}/forest.json")
        nodes = read_completed_parquet(spark, f"{path}/nodes")
        trees = IsolationTrees(nodes, metadata.pop("rows_per_tree"))
        calibration = Calibration(**metadata)
        return cls(trees, lambda: calibration)


def sample_rows_per_tree(
    df: DataFrame, total_rows: int, rows_per_tree: int, settings: TrainingSettings
) -> DataFrame:
    """Sample the full dataset without replacement, independently for each tree.

    Each tree samples its own row indices. The distinct indices are then mapped to a random pool
    of the same size, which is equivalent to sampling a randomly permuted table. This moves at most
    ``trees * rows_per_tree`` rows or assignments and avoids replicating the table per tree.
    """
    spark = df.sparkSession
    rng = np.random.default_rng(settings.seed)
    indices = [
        rng.choice(total_rows, rows_per_tree, replace=False)
        for _ in range(settings.trees)
    ]
    unique_indices, pool_indices = np.unique(
        np.concatenate(indices), return_inverse=True
    )
    if "row_id" in df.columns:
        rand_sql = seeded_uniform(settings.seed, "isolation", "row_id")
        sampled = sample_rows(
            df.select("row_id", "features"), len(unique_indices), total_rows, rand_sql
        )
    else:
        keyed = df.select("transaction_id", "features")
        sampled = sample_by_key(
            keyed, len(unique_indices), total_rows, ["transaction_id"], settings.seed
        )
    pool = sampled.selectExpr("features", "rank_no - 1L AS pool_no")
    tree_ids = np.arange(settings.trees).repeat(rows_per_tree)
    assignments = spark.createDataFrame(
        pa.table({"tree_id": tree_ids, "pool_no": pool_indices})
    )
    num_partitions = min(settings.trees, spark.sparkContext.defaultParallelism)
    return pool.join(broadcast(assignments), "pool_no").repartition(
        num_partitions, "tree_id"
    )
