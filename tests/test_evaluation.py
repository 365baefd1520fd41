from __future__ import annotations

import numpy as np
import pytest

from riskloom.operators.evaluation import Thresholds, approximate_ranking_metrics
from riskloom.operators.profiles import histogram
from riskloom.operators.scores import blend_scores, count_risk_levels_by_policy
from tests.support import average_precision, collect_column, roc_auc, table, tuples


def make_scores_df(spark, labels, scores):
    return table(spark, zip(labels, scores), "is_fraud INT, fraud_probability DOUBLE")


def test_threshold_summary_matches_hand_computed_values(spark):
    df = make_scores_df(spark, [0, 0, 1, 1, None], [0.1, 0.4, 0.35, 0.8, 0.9])
    summary = Thresholds.of(df, "fraud_probability").summary().first()
    assert (summary.roc_auc, summary.pr_auc) == pytest.approx((0.75, 5 / 6))
    assert tuple(summary.best) == pytest.approx((0.35, 0.8, 2 / 3, 1))


@pytest.mark.usefixtures("as_if_huge")
def test_auc_metrics_match_reference_with_many_ties(spark):
    rng = np.random.default_rng(10)
    labels = (rng.random(2000) < 0.1).astype(int)
    scores = (rng.random(2000) * 0.7 + 0.3 * labels).round(2)
    metrics = (
        Thresholds.of(make_scores_df(spark, labels, scores), "fraud_probability")
        .metrics()
        .first()
    )
    assert metrics.roc_auc == pytest.approx(roc_auc(labels, scores), abs=1e-12)
    assert metrics.pr_auc == pytest.approx(average_precision(labels, scores), abs=1e-12)


@pytest.mark.parametrize("label", [0, 1])
def test_auc_metrics_are_null_for_a_single_class(spark, label):
    df = make_scores_df(spark, [label] * 2, [0.2, 0.7])
    thresholds = Thresholds.of(df, "fraud_probability")
    assert tuples(thresholds.metrics().select("roc_auc", "pr_auc")) == [(None, None)]
    assert tuples(approximate_ranking_metrics(df)) == [(2, 2 * label, None, None)]
    assert collect_column(thresholds.pr_curve(), "recall", "point_no") == [
        0,
        0.5 if label else 1,
        1,
    ]
    undefined_rate_col = "false_positive_rate" if label else "true_positive_rate"
    assert collect_column(thresholds.roc_curve(), undefined_rate_col, "point_no") == [
        0,
        None,
        None,
    ]
    assert thresholds.summary().first().best.threshold == 0.2


@pytest.mark.parametrize(
    "squeeze",
    [lambda s: s, lambda s: s**40, lambda s: 1 - s * 1e-9, lambda s: s.round(1)],
    ids=["spread", "near zero", "near one and reversed", "tied"],
)
def test_approximate_auc_is_within_tolerance_across_score_distributions(spark, squeeze):
    rng = np.random.default_rng(11)
    labels = (rng.random(30_000) < 0.15).astype(int)
    scores = squeeze(rng.beta(1 + 2 * labels, 2))
    metrics_df = approximate_ranking_metrics(make_scores_df(spark, labels, scores))
    row_count, fraud_count, approx_roc_auc, approx_pr_auc = metrics_df.first()
    assert (row_count, fraud_count) == (len(labels), labels.sum())
    assert approx_roc_auc == pytest.approx(roc_auc(labels, scores), abs=0.001)
    assert approx_pr_auc == pytest.approx(average_precision(labels, scores), abs=0.005)


@pytest.mark.parametrize(
    "values", [[3.0] * 4, list(np.random.default_rng(12).normal(size=300))]
)
def test_histogram_matches_numpy(spark, values):
    bins_df = histogram(table(spark, zip(values), "x DOUBLE"), "x")
    densities, edges = np.histogram(values, bins=50, density=True)
    assert collect_column(bins_df, "density", "bin_no") == pytest.approx(densities)
    assert collect_column(bins_df, "bin_high", "bin_no") == pytest.approx(edges[1:])


def test_single_row_batch_gets_max_anomaly_score(spark):
    row = blend_scores(
        spark.sql("SELECT 0D AS fraud_probability, 0.2D AS raw_anomaly")
    ).first()
    assert (row.anomaly_score, row.hybrid_score, row.risk_level) == (1, 0.3, "medium")


def test_counts_risk_levels_when_policies_require_multiple_passes(spark):
    policies_df = spark.range(70).selectExpr(
        "string(id) AS policy_name", "id / 100 AS alert_threshold"
    )
    outputs_df = spark.sql("SELECT 0D AS fraud_probability, 1D AS anomaly_score")
    level_counts = tuples(count_risk_levels_by_policy(outputs_df, policies_df))
    assert len(level_counts) == 4 * 70
    assert sorted(int(name) for name, _, _, alerts in level_counts if alerts) == list(
        range(31)
    )
