"""Test rules and reports against hand-computed results on small synthetic datasets."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest

from riskloom.operators import alerts, evaluation, signals
from riskloom.sources.exports import export_alerts
from riskloom.sources.schemas import SCHEMAS
from tests.support import assert_same_rows, collect_column, table, tuples

NOON = datetime(2026, 3, 1, 12)
RISK_SIGNALS_SCHEMA = """id INT, is_night_transaction INT, amount_above_p95 INT, amount_is_round INT,
    is_new_location INT, transaction_frequency BIGINT, amount_deviation DOUBLE,
    amount_ratio_to_category_mean DOUBLE"""


@pytest.fixture(scope="module")
def warned(spark):
    rows = [
        (0, 0, 0, 0, 0, 10, 2.0, 3.0),
        (1, 1, 0, 0, 0, 1, None, None),
        (2, 0, 1, 0, 0, 1, 0.0, 1.0),
        (3, 0, 0, 1, 0, 1, -2.26, 1.0),
        (4, 0, 0, 0, 1, 1, 0.0, 1.0),
        (5, 0, 0, 0, 0, 11, 0.0, 1.0),
        (6, 1, 1, 0, 0, 1, 0.0, 1.0),
        (7, 1, 1, 1, 1, 11, 2.5, 12.04),
    ]
    indicators_df = signals.with_risk_indicators(
        table(spark, rows, RISK_SIGNALS_SCHEMA)
    )
    return signals.with_contributing_factors(indicators_df)


@pytest.fixture(scope="module")
def stored(spark):
    rows = [
        ("ALT-999999", "t1", "critical", 0.9, ["a", "b", "c", "d"], NOON, "open", ""),
        ("ALT-1000000", "t2", "critical", 0.9, ["a", "a"], NOON, "open", "old note"),
        ("ALT-000003", "t2", "high", 0.53125, ["b"], NOON, "confirmed_fraud", ""),
        ("ALT-000004", "t4", "high", 0.6, [], NOON, "investigating", ""),
    ]
    return table(spark, rows, SCHEMAS["alerts"])


@pytest.fixture(scope="module")
def feedback(spark):
    rows = [
        (1, "ALT-999999", "false_positive", "first", datetime(2026, 3, 2)),
        (2, "ALT-1000000", "false_positive", "", datetime(2026, 3, 2)),
        (3, "ALT-999999", "confirmed_fraud", None, datetime(2026, 3, 3)),
        (4, "alt-000004", "dismissed", "typo", datetime(2026, 3, 5)),
    ]
    return table(spark, rows, SCHEMAS["alert_feedback"])


@pytest.fixture(scope="module")
def current(stored, feedback):
    return alerts.apply_feedback(stored, feedback)


def test_heuristic_score_applies_risk_indicator_weights(warned):
    expected = [0, 0.15, 0.25, 0.10, 0.20, 0.15, 0.55, 1]
    assert collect_column(warned, "risk_score_heuristic", "id") == pytest.approx(
        expected
    )


def test_contributing_factors_have_expected_text_and_order(warned):
    factors = collect_column(warned, "contributing_factors", "id")
    assert factors[0] == ["No significant risk factors identified"]
    assert factors[1] == ["Night-time transaction"]
    assert factors[3] == [
        "Round transaction amount",
        "Amount deviation from customer mean (-2.3 sigma)",
    ]
    assert factors[7] == [
        "Night-time transaction",
        "Unusually high amount",
        "New geographic location",
        "Round transaction amount",
        "Rapid transaction succession",
        "High amount during night hours",
        "Amount deviation from customer mean (+2.5 sigma)",
        "Amount 12.0x category average",
    ]


def test_classification_report(spark):
    rows = [(1, 0.9), (1, 0.5), (0, 0.6), (0, 0.7), *[(0, 0.1)] * 6, (None, 0.9)]
    report_df = evaluation.class_report(
        table(spark, rows, "is_fraud INT, fraud_probability DOUBLE")
    )
    expected = [
        ("Legitimate", 6 / 7, 0.75, 0.8, 8),
        ("Fraud", 1 / 3, 0.5, 0.4, 2),
        ("accuracy", None, None, 0.7, 10),
        ("macro avg", 25 / 42, 0.625, 0.6, 10),
        ("weighted avg", 79 / 105, 0.7, 0.72, 10),
    ]
    assert_same_rows(tuples(report_df), expected)


def test_alert_threshold_sweep(spark):
    rows = [(1, 0.8), (1, 0.3), (0, 0.5), (0, 0.1), (None, 0.6)]
    scores_df = table(spark, rows, "is_fraud INT, hybrid_score DOUBLE")
    expected = [
        (30, 4, 2, 1, 2 / 3, 1.0),
        (50, 3, 1, 1, 0.5, 0.5),
        (90, 0, 0, 0, 0.0, 0.0),
    ]
    assert_same_rows(
        tuples(evaluation.alert_threshold_sweep(scores_df, [30, 50, 90])), expected
    )


def test_blend_weight_sweep(spark):
    rows = [(1, 1.0, 0.0), (0, 0.5, 0.5), (0, 0.0, 0.5)]
    scores_df = table(
        spark, rows, "is_fraud INT, fraud_probability DOUBLE, anomaly_score DOUBLE"
    )
    expected = [(0, 0.0, 1 / 3), (50, 0.75, 0.5), (100, 1.0, 1.0)]
    assert_same_rows(
        tuples(evaluation.blend_weight_sweep(scores_df, [0, 50, 100])), expected
    )


def test_unresolved_alerts_and_alert_breakdown(current):
    assert tuples(alerts.filter_unresolved(current).select("alert_id")) == [
        ("ALT-000004",)
    ]
    assert sorted(tuples(alerts.alert_breakdown(current))) == [
        ("risk_level", "critical", 2),
        ("risk_level", "high", 2),
        ("status", "confirmed_fraud", 2),
        ("status", "false_positive", 1),
        ("status", "investigating", 1),
        ("total", "all", 4),
    ]


def test_top_alerts_break_ties_by_alert_number(current):
    assert sorted(tuples(alerts.top_alerts(current, 3))) == [
        (1, "ALT-999999", "t1", 0.9, "critical", "confirmed_fraud", "a; b; c"),
        (2, "ALT-1000000", "t2", 0.9, "critical", "false_positive", "a; a"),
        (3, "ALT-000004", "t4", 0.6, "high", "investigating", ""),
    ]


def test_export_alerts_writes_expected_json(current, tmp_path):
    export_alerts(current, str(tmp_path))
    records = [
        json.loads(line)
        for part_file in tmp_path.glob("*.json")
        for line in part_file.open()
    ]
    by_id = {record.pop("alert_id"): record for record in records}
    assert by_id["ALT-000003"] == {
        "transaction_id": "t2",
        "risk_level": "high",
        "hybrid_score": 0.5312,
        "contributing_factors": ["b"],
        "created_at": "2026-03-01T12:00:00.000000",
        "status": "confirmed_fraud",
        "analyst_notes": "",
    }
    assert [by_id[f"ALT-{n}"]["analyst_notes"] for n in (999999, 1000000)] == [
        "first",
        "old note",
    ]


def test_alert_coverage_counts_each_payment_once(spark, stored):
    rows = [
        *[("t1", "food", 1)] * 2,
        ("t2", "food", 0),
        ("t3", "food", 1),
        ("t5", None, 0),
    ]
    payments_df = table(
        spark, rows, "transaction_id STRING, merchant_category STRING, is_fraud INT"
    )
    expected = [("food", 3, 1, 1, 1, 0.5, 0.5), ("unknown", 1, 0, 0, 0, 0.0, 0.0)]
    assert_same_rows(tuples(alerts.alert_coverage(payments_df, stored)), expected)


def test_false_positive_rates_by_factor_and_day(stored, feedback, current):
    by_factor = [
        ("a", 2, 1, 1, 0.5),
        ("b", 2, 2, 0, 0.0),
        ("c", 1, 1, 0, 0.0),
        ("d", 1, 1, 0, 0.0),
    ]
    assert_same_rows(tuples(alerts.false_positives_by_factor(current)), by_factor)
    by_day = [(2, 1, 2, 2 / 3), (3, 2, 1, 1 / 3), (5, 2, 1, 1 / 3)]
    assert_same_rows(
        tuples(alerts.false_positives_by_day(stored, feedback)),
        [(date(2026, 3, day), *metrics) for day, *metrics in by_day],
    )
