"""End-to-end tests for the training and scoring jobs, using small forests."""

from __future__ import annotations

import math
import shutil
from dataclasses import replace

import numpy as np
import pytest

import riskloom
from riskloom import CardDetector, PaymentDetector, RiskPolicy, cli, read_published
from riskloom.queries import cards_sql, datasets_sql, features_sql, models
from riskloom.sources.exports import export_csv
from riskloom.sources.schemas import load_table, table_path
from tests.support import (
    QUICK_TRAINING,
    assert_blended_scores,
    assert_matches_sql,
    assert_same_rows,
    average_precision,
    roc_auc,
    run_sql,
    tuples,
)


def alert_ids(count):
    return [f"ALT-{number:06d}" for number in range(1, count + 1)]


def chart(points, name, series):
    subset = points[(points.chart == name) & (points.series == series)].sort_values(
        "point_no"
    )
    assert (
        subset.point_no.tolist() == list(range(len(subset)))
        and subset.x.is_monotonic_increasing
    )
    return subset


def test_training_reports_holdout_metrics(spark, small_data, tmp_path):
    result = models.train_transaction_model(
        spark, small_data, QUICK_TRAINING, str(tmp_path)
    )
    rows = result.toPandas()
    test = rows[rows.split == "test"]
    assert (len(rows), len(test)) == (20_000, 4_000)
    assert abs(test.is_fraud.sum() - rows.is_fraud.sum() / 5) <= 1
    assert rows[rows.split == "train"].fraud_probability.isna().all()
    assert (test.predicted_label == (test.fraud_probability > 0.5)).all()

    def read_report(name):
        return read_published(spark, f"{tmp_path}/report", name).toPandas()

    metrics = read_report("metrics").iloc[0]
    assert metrics.roc_auc == pytest.approx(
        roc_auc(test.is_fraud, test.fraud_probability)
    )
    assert metrics.pr_auc == pytest.approx(
        average_precision(test.is_fraud, test.fraud_probability)
    )
    assert metrics.roc_auc >= 0.8 and metrics.pr_auc >= 0.4
    assert metrics.split_method == "random_stratified"
    assert read_report("confusion_matrix").row_count.sum() == len(test)
    assert (
        read_report("feature_importances")
        .set_index("feature")
        .importance["is_new_location"]
        == 0
    )

    folds = read_report("cross_validation")
    assert folds.fold.tolist() == list(range(QUICK_TRAINING.folds))
    assert folds[["tp", "fp", "fn", "tn"]].sum().sum() == len(rows)
    assert (folds.tp + folds.fn).sum() == rows.is_fraud.sum()
    assert folds.mean_f1[0] == pytest.approx(folds.f1.mean())
    assert folds.std_f1[0] == pytest.approx(folds.f1.std(ddof=0))
    assert folds.mean_f1[0] >= 0.4


def test_holdout_equals_first_fold_when_sizes_match(spark, odd_data, tmp_path):
    settings = replace(QUICK_TRAINING, trees=2, folds=5)
    rows = models.train_transaction_model(
        spark, odd_data, settings, str(tmp_path)
    ).toPandas()
    test = rows[rows.split == "test"]
    assert len(test) == math.ceil(len(rows) / 5)
    assert abs(test.is_fraud.sum() - len(test) * rows.is_fraud.mean()) < 1

    reported = read_published(spark, f"{tmp_path}/report", "cross_validation")
    assert (
        reported.where("fold = 0").first().tp
        == (test.is_fraud * test.predicted_label).sum()
    )
    standalone = models.cross_validate_forest(spark, odd_data, settings)
    assert_same_rows(tuples(reported), tuples(standalone))


def test_feature_importances_are_sorted_descending(spark, tiny_data):
    ranked = models.feature_importances(spark, tiny_data, QUICK_TRAINING).toPandas()
    assert ranked.rank_no.tolist() == list(range(1, 16)) and ranked.feature.is_unique
    assert (
        ranked.importance.is_monotonic_decreasing
        and 15 / 32 <= ranked.importance.sum() <= 1
    )


def test_scoring_produces_risk_factors_alerts_and_summary(
    spark, tiny_data, tiny_model, tmp_path
):
    source = table_path(tiny_data, "new_transactions")
    policy = RiskPolicy(alert_threshold=0.25)
    result = riskloom.score_and_alert(spark, source, tiny_model, str(tmp_path), policy)
    risk_factors = result.select("arrival_no", "transaction_id", "contributing_factors")
    assert_matches_sql(risk_factors, features_sql.RISK_FACTORS, tiny_data)

    scores = result.toPandas().sort_values("arrival_no")
    assert_blended_scores(scores)
    assert (scores.alert_id.notna() == (scores.hybrid_score >= 0.25)).all()
    raised_ids = scores.alert_id.dropna().tolist()
    assert raised_ids and raised_ids == alert_ids(len(raised_ids))
    alerts = read_published(spark, str(tmp_path), "alerts").toPandas()
    assert sorted(alerts.alert_id) == raised_ids and set(alerts.status) == {"open"}
    assert read_published(
        spark, str(tmp_path), "alert_summary"
    ).first().total_alerts == len(raised_ids)


def test_scores_are_independent_of_row_order(spark, odd_data, tiny_model):
    detector = PaymentDetector.load(spark, tiny_model)
    payments = load_table(spark, odd_data, "new_transactions")
    reordered = payments.repartition(5).sortWithinPartitions("location")
    assert_same_rows(
        tuples(detector.score(reordered)), tuples(detector.score(payments))
    )
    assert detector.score(payments.limit(0)).isEmpty()


def test_reloaded_model_produces_same_scores(spark, odd_data):
    scores = models.model_save_and_reload(spark, odd_data, QUICK_TRAINING).toPandas()
    assert len(scores) == load_table(spark, odd_data, "new_transactions").count()
    assert (
        scores.probability_before.nunique() > 1 and scores.anomaly_before.nunique() > 1
    )
    assert np.abs(scores.probability_after - scores.probability_before).max() < 1e-12
    assert np.abs(scores.anomaly_after - scores.anomaly_before).max() < 1e-12


@pytest.mark.parametrize(
    "lost", ["random_forest", "isolation_forest", "vocabulary", "*.json", "*"]
)
def test_incomplete_model_directory_fails_to_load(spark, tiny_model, tmp_path, lost):
    shutil.copytree(tiny_model, tmp_path / "copy", ignore=shutil.ignore_patterns(lost))
    with pytest.raises(FileNotFoundError):
        PaymentDetector.load(spark, str(tmp_path / "copy"))


@pytest.mark.usefixtures("as_if_huge")
def test_end_to_end_pipeline_assigns_alert_ids_chronologically(
    spark, odd_data, tmp_path
):
    payments = load_table(spark, odd_data, "transactions")
    settings = replace(QUICK_TRAINING, folds=0)
    result = riskloom.detect_end_to_end(
        spark, payments, str(tmp_path), settings, charts=True
    )
    scores = result.toPandas()
    assert len(scores) == payments.count()
    assert_blended_scores(scores)

    timestamps = payments.select("transaction_id", "txn_time").distinct().toPandas()
    alerts = scores[scores.hybrid_score >= 0.5].merge(timestamps)
    sorted_alerts = alerts.sort_values(["txn_time", "transaction_id", "alert_id"])
    assert (
        sorted_alerts.alert_id.tolist()
        == alert_ids(scores.alert_id.notna().sum())
        != []
    )

    assert (
        read_published(spark, f"{tmp_path}/spot_check", "score_statistics")
        .first()
        .total
        == 20
    )
    assert read_published(spark, f"{tmp_path}/spot_check", "top_scored").count() == 10
    assert read_published(spark, f"{tmp_path}/charts", "hourly").count() == 48
    assert (
        len(PaymentDetector.load(spark, f"{tmp_path}/model").forests.feature_columns)
        == 32
    )


def test_payment_charts(spark, tiny_data):
    points = models.transaction_diagnostics(spark, tiny_data, QUICK_TRAINING).toPandas()
    hourly_counts = sorted(run_sql(datasets_sql.HOURLY_CLASS_COUNTS, tiny_data)[1])
    bins = sorted(run_sql(datasets_sql.AMOUNT_HISTOGRAM, tiny_data)[1])
    assert chart(points, "hourly", "Fraud").y.tolist() == [
        row[1] for row in hourly_counts
    ]
    assert chart(points, "amount", "Legitimate").y.tolist() == pytest.approx(
        [row[-1] for row in bins[:50]]
    )
    assert (
        len(chart(points, "weekday", "all")) == 7
        and len(chart(points, "score", "Fraud")) == 50
    )
    assert points[points.chart == "confusion"].y.sum() == 400
    roc = chart(points, "roc", "all")
    assert roc[["x", "y"]].iloc[[0, -1]].values.tolist() == [[0, 0], [1, 1]]
    assert np.trapezoid(roc.y, roc.x) >= 0.85
    ranked = points[points.chart == "importance"].sort_values("x")
    assert ranked.x.tolist() == list(range(1, 16)) and ranked.y.is_monotonic_decreasing


def test_unlabelled_input_skips_charts_and_fails_training(spark, tiny_data, tmp_path):
    source = table_path(tiny_data, "new_transactions")
    with pytest.warns(UserWarning, match="is_fraud"):
        assert riskloom.diagnose_payments(spark, source, str(tmp_path)).isEmpty()
    with pytest.raises(riskloom.MissingColumnsError):
        riskloom.train_payment_model(spark, source, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_backtest_does_not_leak_holdout_labels(spark, tiny_data, tmp_path):
    payments = load_table(spark, tiny_data, "transactions")
    flipped = payments.withColumn(
        "is_fraud",
        payments["is_fraud"].bitwiseXOR(payments["txn_time"].isNull().cast("int")),
    )
    baseline, perturbed = (
        riskloom.backtest_payments(spark, df, str(tmp_path), QUICK_TRAINING)
        for df in (payments, flipped)
    )
    assert baseline.count() == 400
    assert (
        baseline.where("is_fraud = 1").count()
        != perturbed.where("is_fraud = 1").count()
    )
    assert_same_rows(
        tuples(perturbed.drop("is_fraud")), tuples(baseline.drop("is_fraud"))
    )


def test_oversampled_card_model_scores_only_real_holdout_rows(
    spark, small_data, tmp_path
):
    settings = replace(QUICK_TRAINING, oversample=True)
    scores = models.train_card_model_oversampled(
        spark, small_data, settings, str(tmp_path)
    )
    split_rows = run_sql(cards_sql.TEMPORAL_SPLIT, small_data)[1]
    test_ids = [row[0] for row in split_rows if row[-1] == "test"]
    legitimate_count = sum(row[2] == 0 and row[-1] == "train" for row in split_rows)
    assert sorted(row[0] for row in tuples(scores)) == sorted(test_ids)
    oversampling_report = read_published(spark, f"{tmp_path}/report", "oversampling")
    assert tuples(oversampling_report) == [(2400, 2 * legitimate_count)]
    assert read_published(spark, f"{tmp_path}/report", "metrics").first().roc_auc > 0.5

    cards = load_table(spark, small_data, "card_transactions")
    rescored = CardDetector.load(spark, str(tmp_path)).score(
        cards.join(scores, "row_id", "semi")
    )
    assert_same_rows(tuples(rescored.drop("risk_level")), tuples(scores))


def test_saved_card_model_assigns_risk_levels_to_holdout_rows(spark, odd_data):
    scores = models.score_cards(spark, odd_data, QUICK_TRAINING).toPandas()
    test_ids = [
        row[0]
        for row in run_sql(cards_sql.TEMPORAL_SPLIT, odd_data)[1]
        if row[-1] == "test"
    ]
    assert sorted(scores.row_id) == sorted(test_ids)
    assert_blended_scores(scores)


def test_card_charts(spark, tiny_data):
    points = models.card_diagnostics(spark, tiny_data, QUICK_TRAINING).toPandas()
    assert set(points.chart) == {"confusion", "roc", "score", "importance"}
    assert points[points.chart == "confusion"].y.sum() == 60


def test_cli_benchmark_writes_model_comparison(spark, tiny_data, tmp_path, capsys):
    cards = load_table(spark, tiny_data, "card_transactions").drop("row_id", "v20")
    headers = {"elapsed_seconds": "Time", "amount": "Amount", "is_fraud": "Class"}
    export_csv(
        cards.toDF(*(headers.get(c, c.upper()) for c in cards.columns)),
        f"{tmp_path}/in",
    )
    args = ["benchmark", "--data", f"{tmp_path}/in", "--output", f"{tmp_path}/out"]
    assert cli.main([*args, "--trees", "4"]) == 0
    assert "Hybrid (RF+IF)" in capsys.readouterr().out

    metrics = (
        read_published(spark, f"{tmp_path}/out", "comparison")
        .toPandas()
        .set_index("model")
    )
    assert set(metrics.test_rows) == {60} and metrics.roc_auc.between(0, 1).all()
    assert metrics.index[metrics.f1.isna()].tolist() == ["Isolation Forest"]
    csv_text = next((tmp_path / "out" / "comparison_csv").glob("*.csv")).read_text()
    assert csv_text.startswith("model,roc_auc,pr_auc,f1,precision,recall\n")


def test_cli_reports_missing_inputs(spark, tiny_data, tiny_model, tmp_path, capsys):
    source = table_path(tiny_data, "transactions")
    missing_path = str(tmp_path / "nowhere")
    output_args = ["--output", str(tmp_path / "out")]
    assert cli.main(["train", "--data", missing_path, *output_args]) == 1
    assert (
        cli.main(["score", "--data", source, "--model", missing_path, *output_args])
        == 1
    )
    assert (
        cli.main(["score", "--data", missing_path, "--model", tiny_model, *output_args])
        == 1
    )
    assert cli.main(["benchmark", "--data", source, *output_args]) == 1
    assert "elapsed_seconds" in capsys.readouterr().err
