"""Tests that force the model queries onto the large-table code path using small synthetic data."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.ml.classification import RandomForestClassifier

from riskloom import TrainingSettings
from riskloom.models import random_forest
from riskloom.queries import models, streams

SETTINGS = TrainingSettings(trees=3, max_depth=4, folds=2)
OVERSAMPLING_SETTINGS = replace(SETTINGS, oversample=True)


def test_training_data_is_not_sampled_by_default(spark):
    columns = (
        "id AS row_id",
        "array(double(id)) AS features",
        "int(id % 50 = 0) AS is_fraud",
    )
    df = spark.range(10_500_000).selectExpr(*columns)
    assert random_forest.PreparedTrainingData.of(df).rows.count() == 10_500_000


@pytest.mark.parametrize(
    ("query", "settings", "share"),
    [
        (
            models.train_custom_model,
            SETTINGS,
            "IF(split = 'test', fraud_probability, 0)",
        ),
        (models.backtest_transaction_model, SETTINGS, "fraud_probability"),
        (models.detect_end_to_end, SETTINGS, "fraud_probability"),
        (models.cross_validate_forest, SETTINGS, "(tp + fp) / (tp + fp + fn + tn)"),
        (models.feature_importances, SETTINGS, "importance"),
        (models.model_save_and_reload, SETTINGS, "probability_after"),
        (models.score_and_alert, SETTINGS, "fraud_probability"),
        (models.score_into_alert_store, SETTINGS, "fraud_probability"),
        (streams.stream_score_batches, SETTINGS, "fraud_probability"),
        (streams.stream_score_requests, SETTINGS, "fraud_probability"),
        (models.transaction_diagnostics, SETTINGS, "IF(chart = 'roc', y, 0)"),
        (models.score_csv_feed, SETTINGS, "fraud_probability"),
        (
            models.train_transaction_model,
            SETTINGS,
            "IF(split = 'test', fraud_probability, 0)",
        ),
        (
            models.train_card_model_oversampled,
            OVERSAMPLING_SETTINGS,
            "fraud_probability",
        ),
        (models.card_benchmark, OVERSAMPLING_SETTINGS, "roc_auc"),
        (models.train_card_model, SETTINGS, "fraud_probability"),
        (models.score_card_files, SETTINGS, "fraud_probability"),
        (models.card_diagnostics, SETTINGS, "IF(chart = 'roc', y, 0)"),
        (models.score_cards, SETTINGS, "fraud_probability"),
    ],
)
def test_query_supports_histogram_based_forest(
    spark, odd_data, monkeypatch, query, settings, share
):
    monkeypatch.setattr(RandomForestClassifier, "_fit", None)
    monkeypatch.setattr(random_forest, "_SMALL_TABLE_ROWS", 0)
    values = (
        query(spark, odd_data, settings)
        .selectExpr(f"{share} AS share")
        .toPandas()
        .share
    )
    assert values.between(0, 1).all() and values.between(0, 1, "neither").any()
