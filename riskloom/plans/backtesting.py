"""Backtest models on an out-of-time holdout set of payments."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import require_columns
from riskloom.models.detectors import PaymentDetector
from riskloom.models.hybrid import HybridForests, training_examples
from riskloom.models.isolation_forest import IsolationTrees
from riskloom.models.payment_features import PaymentFeatures
from riskloom.models.training_settings import DEFAULT_TRAINING, TrainingSettings
from riskloom.operators.evaluation import Thresholds, compare_models
from riskloom.operators.profiles import class_balance
from riskloom.operators.sampling import temporal_split
from riskloom.operators.scaling import feature_vectors
from riskloom.operators.scores import blend_scores
from riskloom.plans.training import train_card_detector
from riskloom.runtime import materialize, scratch_scope
from riskloom.sources.exports import export_csv
from riskloom.sources.folders import publish, read_published
from riskloom.sources.readers import Source, read_cards, read_payments

BENCHMARK_TRAINING = replace(DEFAULT_TRAINING, oversample=True)
COMPARISON_COLUMNS = ("model", "roc_auc", "pr_auc", "f1", "precision", "recall")


@scratch_scope()
def backtest_payments(
    spark: SparkSession,
    source: Source,
    output: str,
    settings: TrainingSettings = DEFAULT_TRAINING,
) -> DataFrame:
    """Fit features and forests on the earlier payments only, and score the rest as one batch.

    Writes ``scores``, ``metrics`` and ``class_balance``, and returns the scores.
    """
    payments = read_payments(spark, source)
    require_columns(payments.columns, ["is_fraud"], "The training input")
    split_df = temporal_split(
        payments, "txn_time", "transaction_id", settings.test_share
    )

    feature_model, features_df = PaymentFeatures().fit_transform(
        split_df.where("split = 'train'")
    )
    columns = ["row_no AS row_id", "is_fraud", "split"]
    train_df = materialize(
        feature_vectors(features_df, feature_model.feature_columns, columns)
    )
    forests = HybridForests(feature_model.feature_columns, settings).fit(
        training_examples(train_df, settings)
    )

    scores = PaymentDetector(feature_model, forests).score(
        split_df.where("split = 'test'")
    )
    tables = {
        "scores": scores,
        "metrics": Thresholds.of(scores, "fraud_probability").metrics(),
        "class_balance": class_balance(split_df),
    }
    publish(spark, output, tables)
    return read_published(spark, output, "scores")


@scratch_scope()
def benchmark_cards(
    spark: SparkSession,
    source: Source,
    output: str,
    settings: TrainingSettings = BENCHMARK_TRAINING,
) -> DataFrame:
    """Compare the supervised, unsupervised and blended models on out-of-time card payments.

    Writes ``comparison``, its main columns as CSV under ``comparison_csv``, and ``class_balance``.
    """
    training = train_card_detector(read_cards(spark, source), settings)
    test_df = training.rows.where("split = 'test'")
    anomaly_column = "anomaly_score"
    if settings.oversample:
        # Refit on real rows, as oversampling makes fraud look normal to an isolation forest.
        isolation_trees = IsolationTrees.grow(
            training.rows.where("split = 'train'"), settings
        )
        anomaly_column = "strangeness"
        test_df = isolation_trees.with_score(test_df, anomaly_column)

    scores = blend_scores(training.detector.forests.outputs(test_df))
    tables = {
        "comparison": compare_models(scores, anomaly_column),
        "class_balance": class_balance(training.rows),
    }
    publish(spark, output, tables)
    comparison = read_published(spark, output, "comparison")
    export_csv(comparison.select(*COMPARISON_COLUMNS), f"{output}/comparison_csv")
    return comparison
