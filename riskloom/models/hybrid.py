"""Hybrid model: a random forest and an isolation forest trained on the same data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.expressions import add_columns, double, records, text
from riskloom.models.isolation_forest import IsolationForest, IsolationForestModel
from riskloom.models.random_forest import (
    PreparedTrainingData,
    RandomForest,
    RandomForestModel,
)
from riskloom.models.stages import BaseEstimator
from riskloom.models.training_settings import DEFAULT_TRAINING, TrainingSettings
from riskloom.operators.oversampling import (
    balanced_training_set,
    generate_synthetic_frauds,
)
from riskloom.runtime import run_concurrently, materialize_wide
from riskloom.sources.folders import read_settings, write_settings

TOP_FEATURES = 15


def training_examples(
    df: DataFrame, settings: TrainingSettings = DEFAULT_TRAINING
) -> DataFrame:
    """Return the training split, oversampled if ``settings.oversample`` is enabled."""
    train_df = df.where("split = 'train'").select("row_id", "features", "is_fraud")
    if not settings.oversample:
        return train_df
    synthetic_df = generate_synthetic_frauds(
        train_df, settings.seed, settings.exact_neighbours
    )
    return materialize_wide(balanced_training_set(train_df, synthetic_df))


def rank_features(
    spark: SparkSession,
    names: Sequence[str],
    forest: RandomForestModel,
    top_n: int | None = None,
) -> DataFrame:
    """Rank features by descending impurity-based importance, breaking ties by model order."""
    ranked = sorted(zip(names, forest.importances), key=lambda feature: -feature[1])[
        :top_n
    ]
    records_sql = records(
        {"rank_no": str(rank), "feature": text(name), "importance": double(importance)}
        for rank, (name, importance) in enumerate(ranked, start=1)
    )
    return spark.sql(f"SELECT {records_sql}")


class HybridForests(BaseEstimator):
    """Fits the random forest and the isolation forest on the same training examples."""

    def __init__(
        self,
        feature_columns: Sequence[str],
        settings: TrainingSettings = DEFAULT_TRAINING,
    ) -> None:
        super().__init__()
        self.feature_columns = list(feature_columns)
        self.settings = settings

    def _fit(self, dataset: DataFrame) -> HybridModel:
        return self.fit_arranged(
            dataset, PreparedTrainingData.of(dataset, self.settings)
        )

    def fit_arranged(
        self, train_df: DataFrame, prepared: PreparedTrainingData
    ) -> HybridModel:
        """Fit both forests, reusing the ``prepared`` training data for the random forest."""
        forests = run_concurrently(
            train_df.sparkSession,
            partial(RandomForest(self.settings).fit_arranged, prepared),
            partial(IsolationForest(self.settings).fit, train_df),
        )
        return HybridModel(self.feature_columns, *forests)


class HybridModel(Model):
    """Adds ``fraud_probability`` and ``raw_anomaly`` to rows with a ``features`` array.

    Blending min-max scales ``raw_anomaly``, which cancels any offset. This model therefore
    outputs the negated isolation score, so scoring never blocks on calibration.
    """

    def __init__(
        self,
        feature_columns: Sequence[str],
        classifier: RandomForestModel,
        isolation: IsolationForestModel,
    ) -> None:
        super().__init__()
        self.feature_columns = list(feature_columns)
        self.classifier = classifier
        self.isolation = isolation

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored = self.isolation.trees.with_score(
            self.classifier.transform(dataset), "raw_anomaly"
        )
        return add_columns(scored, {"raw_anomaly": "-raw_anomaly"})

    def trained_range(self) -> tuple[float, float]:
        """Return the minimum and maximum ``raw_anomaly`` over the training data."""
        stats = self.isolation.calibration()
        return stats.lowest_raw - stats.offset, stats.highest_raw - stats.offset

    def outputs(self, df: DataFrame) -> DataFrame:
        """Score ``df``, drop ``features`` and materialize the result, which blending reads twice."""
        return materialize_wide(self.transform(df).drop("features"))

    def save(self, spark: SparkSession, path: str) -> None:
        run_concurrently(
            spark,
            partial(self.classifier.save, spark, f"{path}/random_forest"),
            partial(self.isolation.save, spark, f"{path}/isolation_forest"),
        )
        write_settings(
            spark, f"{path}/inputs.json", {"feature_columns": self.feature_columns}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> HybridModel:
        feature_columns = read_settings(spark, f"{path}/inputs.json")["feature_columns"]
        forests = run_concurrently(
            spark,
            partial(RandomForestModel.load, spark, f"{path}/random_forest"),
            partial(IsolationForestModel.load, spark, f"{path}/isolation_forest"),
        )
        return cls(feature_columns, *forests)
