"""Tests for the fraud ranking quality of the model queries on unseen data.

The card tests use the largest sample because only it has enough frauds in its temporal holdout.
The forests are smaller than the default, which makes the quality thresholds harder to meet.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from riskloom import TrainingSettings
from riskloom.queries import files_sql, models, streams
from tests.support import assert_blended_scores, roc_auc, run_sql

SETTINGS = TrainingSettings(trees=25, folds=0)
OVERSAMPLING_SETTINGS = replace(SETTINGS, oversample=True)


@pytest.fixture(scope="module")
def many_cards(data_root):
    return str(data_root / "sf0.1")


def test_card_model_meets_min_auc(spark, many_cards):
    scores = models.train_card_model(spark, many_cards, SETTINGS).toPandas()
    assert len(scores) == 6000 and scores.is_fraud.sum() >= 30
    assert (scores.predicted_label == (scores.fraud_probability > 0.5)).all()
    assert roc_auc(scores.is_fraud, scores.fraud_probability) >= 0.8


def test_oversampled_card_model_meets_min_auc(spark, many_cards):
    scores = models.train_card_model_oversampled(
        spark, many_cards, OVERSAMPLING_SETTINGS
    ).toPandas()
    assert roc_auc(scores.is_fraud, scores.fraud_probability) >= 0.8
    assert roc_auc(scores.is_fraud, scores.hybrid_score) >= 0.8


def test_all_benchmark_models_meet_min_auc(spark, many_cards):
    metrics = (
        models.card_benchmark(spark, many_cards, OVERSAMPLING_SETTINGS)
        .toPandas()
        .set_index("model")
    )
    assert metrics.roc_auc["Isolation Forest"] >= 0.7
    assert (metrics.roc_auc[["Random Forest", "Hybrid (RF+IF)"]] >= 0.8).all()


def test_card_roc_curve_meets_min_auc(spark, many_cards):
    points = (
        models.card_diagnostics(spark, many_cards, SETTINGS)
        .where("chart = 'roc'")
        .toPandas()
    )
    roc = points.sort_values("point_no")
    assert np.trapezoid(roc.y, roc.x) >= 0.85


def test_custom_model_meets_min_auc_for_both_split_methods(spark, many_cards):
    test = (
        models.train_custom_model(spark, many_cards, SETTINGS)
        .where("split = 'test'")
        .toPandas()
    )
    aucs = [
        roc_auc(group.label, group.fraud_probability)
        for _, group in test.groupby("split_method")
    ]
    assert len(aucs) == 2 and min(aucs) >= 0.8


def test_card_model_meets_min_auc_on_ingested_files(spark, many_cards):
    scores = models.score_card_files(spark, many_cards, SETTINGS).toPandas()
    labels = {
        row[:2]: row[-1] for row in run_sql(files_sql.INGEST_CARD_FILES, many_cards)[1]
    }
    y_true = [
        labels.get(line_key) for line_key in zip(scores.file_name, scores.line_no)
    ]
    assert y_true.count(1) >= 20 and roc_auc(y_true, scores.fraud_probability) >= 0.8


def test_end_to_end_pipeline_meets_min_auc(spark, small_data):
    scores = models.detect_end_to_end(spark, small_data, SETTINGS).toPandas()
    assert roc_auc(scores.is_fraud, scores.hybrid_score) >= 0.85


def test_backtest_meets_min_auc(spark, small_data):
    scores = models.backtest_transaction_model(spark, small_data, SETTINGS).toPandas()
    assert roc_auc(scores.is_fraud, scores.fraud_probability) >= 0.8
    assert roc_auc(scores.is_fraud, scores.hybrid_score) >= 0.8


@pytest.mark.parametrize(
    ("query", "reason"),
    [
        (models.score_and_alert, "High amount during night hours"),
        (models.score_csv_feed, "High amount during night hours"),
        (streams.stream_score_batches, "High amount during night hours"),
        (streams.stream_score_requests, "Unusually high amount"),
    ],
)
def test_rows_with_strong_risk_factor_score_higher(spark, small_data, query, reason):
    scores = query(spark, small_data, SETTINGS).toPandas()
    assert_blended_scores(scores)
    flagged = scores.contributing_factors.map(lambda factors: reason in list(factors))
    assert (
        scores.fraud_probability[flagged].mean()
        > scores.fraud_probability[~flagged].mean()
    )
