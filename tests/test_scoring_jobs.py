"""Tests for scoring with persistent stores, CSV feeds, card files and custom schemas."""

from __future__ import annotations

import csv
import math
import re
from datetime import datetime

import pytest

import riskloom
from riskloom import (
    AlertStore,
    CardDetector,
    PaymentDetector,
    RiskPolicy,
    cli,
    read_published,
)
from riskloom.queries import cards_sql, features_sql, files_sql, models
from riskloom.sources.exports import export_csv
from riskloom.sources.schemas import load_table
from tests.support import (
    QUICK_TRAINING,
    assert_blended_scores,
    assert_matches_sql,
    assert_same_rows,
    collect_column,
    run_sql,
    table,
    tuples,
)

LOW_THRESHOLD_POLICY = RiskPolicy(alert_threshold=0.25)


def test_runs_share_history_and_alert_id_sequence(spark, odd_data, tmp_path):
    result = models.score_into_alert_store(
        spark, odd_data, QUICK_TRAINING, str(tmp_path)
    )
    risk_factors = result.select("arrival_no", "transaction_id", "contributing_factors")
    assert_matches_sql(risk_factors, features_sql.PER_BATCH_RISK_FACTORS, odd_data)
    rows = result.toPandas().sort_values(["batch_id", "arrival_no"])
    assert_blended_scores(rows)
    for column in ("alert_id", "status", "analyst_notes"):
        assert (rows[column].notna() == (rows.hybrid_score >= 0.5)).all()

    alerts = rows.dropna(subset="alert_id")
    assert alerts.alert_id.tolist() == [
        f"ALT-{1_000_019 + n}" for n in range(len(alerts))
    ]
    expected_state = dict.fromkeys(alerts.alert_id, ("open", ""))
    feedback_sql = (
        "SELECT alert_id, status, notes FROM alert_feedback ORDER BY feedback_no"
    )
    for alert_id, status, notes in run_sql(feedback_sql, odd_data)[1]:
        if alert_id in expected_state:
            expected_state[alert_id] = status, notes or expected_state[alert_id][1]
    assert list(zip(alerts.status, alerts.analyst_notes)) == list(
        expected_state.values()
    )
    assert expected_state["ALT-1000020"] != ("open", "")

    def read_report(name):
        return read_published(spark, f"{tmp_path}/store/report", name).first()

    assert len(list(tmp_path.glob("store/history/*-keys"))) == 2
    assert read_report("score_statistics")[:2] == pytest.approx(
        (len(rows), rows.hybrid_score.mean())
    )
    assert read_report("alert_summary").total_alerts == 26 + len(alerts)
    payments = load_table(spark, odd_data, "new_transactions")
    rescored = riskloom.score_into_store(
        spark, payments, f"{tmp_path}/model", f"{tmp_path}/store"
    )
    assert_same_rows(tuples(rescored), tuples(result))


def test_daily_runs_resume_alert_ids_after_failure(
    spark, tiny_model, tmp_path, monkeypatch
):
    def run_daily_job(day, *extra_args):
        (tmp_path / f"{day}.csv").write_text(
            f"customer_id,amount\nc,{day}\nc,{day}00\n"
        )
        args = [
            "--data",
            f"{tmp_path}/{day}.csv",
            "--model",
            tiny_model,
            "--threshold",
            "0",
        ]
        return cli.main(["store", *args, "--output", f"{tmp_path}/store", *extra_args])

    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(AlertStore, "raise_alerts")
        run_daily_job(1)
    feedback = tmp_path / "feedback.csv"
    feedback.write_text(
        "feedback_no,alert_id,status,notes,updated_at\n1,ALT-000004,dismissed,,\n"
    )
    assert run_daily_job(1, "--feedback", str(feedback)) == run_daily_job(2) == 0
    alerts = AlertStore(spark, f"{tmp_path}/store").current()
    assert collect_column(alerts, "alert_id", "alert_id") == [
        f"ALT-00000{n}" for n in (1, 2, 3, 4)
    ]
    assert collect_column(alerts, "status", "alert_id") == [
        "open",
        "open",
        "open",
        "dismissed",
    ]


def make_feed_df(spark, lines):
    """Parse a feed file's valid lines into a DataFrame, deriving the schema from its header."""

    def parse_field(name, text):
        if name == "amount":
            return float(text) if re.fullmatch(r"-?[0-9.]+", text) else None
        if name == "timestamp":
            return datetime.fromisoformat(text) if re.match(r"\d{4}-", text) else None
        return text or None

    well_formed = [
        (line_no, line) for line_no, line in lines if line.count('"') % 2 == 0
    ]
    (_, header), *records = [
        (line_no, next(csv.reader([line]))) for line_no, line in well_formed
    ]
    rows = [
        (
            line_no,
            *(
                parse_field(name, text)
                for name, text in zip(header, fields + [""] * len(header))
            ),
        )
        for line_no, fields in records
        if 0 < len(fields) <= len(header)
    ]
    column_ddl = {"amount": "amount DOUBLE", "timestamp": "txn_time TIMESTAMP_NTZ"}
    columns = [
        "arrival_no BIGINT",
        *(column_ddl.get(name, f"{name} STRING") for name in header),
    ]
    if "transaction_id" not in header:
        rows = [(*row, f"txn_{index}") for index, row in enumerate(rows)]
        columns.append("transaction_id STRING")
    return table(spark, rows, ", ".join(columns))


def test_feed_files_are_scored_independently(spark, odd_data, tiny_model, tmp_path):
    lines = load_table(spark, odd_data, "feed_lines")
    scores = riskloom.score_feed(
        spark, lines, tiny_model, str(tmp_path), LOW_THRESHOLD_POLICY
    )
    detector = PaymentDetector.load(spark, tiny_model)
    names = {row[0] for row in tuples(scores)}
    assert len(names) == 6
    for name in names:
        file_lines = sorted(row[1:] for row in tuples(lines) if row[0] == name)
        actual = scores.where(scores["file_name"] == name).drop("file_name", "alert_id")
        assert_same_rows(
            tuples(actual), tuples(detector.score(make_feed_df(spark, file_lines)))
        )

    rows = scores.toPandas().sort_values(["file_name", "line_no"])
    alert_ids = rows.alert_id[
        rows.hybrid_score >= LOW_THRESHOLD_POLICY.alert_threshold
    ].tolist()
    assert alert_ids == [f"ALT-{n + 1:06d}" for n in range(rows.alert_id.count())] != []
    assert read_published(spark, str(tmp_path), "alerts").count() == len(alert_ids)
    assert read_published(spark, str(tmp_path), "rejected_lines").count() == 12
    assert tuples(read_published(spark, str(tmp_path), "refused_files")) == [
        ("headless.csv", [])
    ]


def test_card_files_are_scored_independently_with_or_without_labels(
    spark, odd_data, tmp_path
):
    scores = models.score_card_files(
        spark, odd_data, QUICK_TRAINING, str(tmp_path)
    ).toPandas()
    assert_blended_scores(scores)
    labelled_keys = {
        row[:2] for row in run_sql(files_sql.INGEST_CARD_FILES, odd_data)[1]
    }
    assert labelled_keys and labelled_keys <= set(zip(scores.file_name, scores.line_no))
    assert set(scores.groupby("file_name").anomaly_score.max()) == {1}

    columns = ["Amount", "Time", *(f"V{number}" for number in range(1, 11))]
    values = [[float(row * col) for col in range(12)] for row in range(4)]
    lines = [",".join(map(str, row)) for row in [columns, *values]]
    (tmp_path / "new.csv").write_text("\n".join(lines))
    args = ["--data", f"{tmp_path}/new.csv", "--model", f"{tmp_path}/model"]
    assert cli.main(["score", *args, "--output", f"{tmp_path}/new"]) == 0
    cards = table(spark, values, ", ".join(f"{name} DOUBLE" for name in columns))
    table_scores = riskloom.score_cards(
        spark, cards, f"{tmp_path}/model", f"{tmp_path}/table"
    )
    file_scores = read_published(spark, f"{tmp_path}/new", "scores")
    expected = collect_column(table_scores, "hybrid_score", "row_id")
    assert collect_column(file_scores, "hybrid_score", "line_no") == expected


def test_loading_wrong_model_type_reports_actual_type(spark, tiny_model):
    with pytest.raises(ValueError, match="holds a PaymentDetector"):
        CardDetector.load(spark, tiny_model)


def test_custom_model_trains_with_both_split_methods(spark, odd_data, tmp_path):
    rows = models.train_custom_model(
        spark, odd_data, QUICK_TRAINING, str(tmp_path)
    ).toPandas()
    assert (rows.fraud_probability.notna() == (rows.split == "test")).all()
    temporal, stratified = (
        rows[rows.split_method == m] for m in ("temporal", "random_stratified")
    )
    expected = {
        (row[0], row[2], row[-1])
        for row in run_sql(cards_sql.TEMPORAL_SPLIT, odd_data)[1]
    }
    assert set(zip(temporal.row_id, temporal.label, temporal.split)) == expected
    test = stratified[stratified.split == "test"]
    assert len(stratified) == len(expected) and len(test) == math.ceil(
        len(expected) / 5
    )
    assert abs(test.label.sum() - len(test) * stratified.label.mean()) <= 0.5

    for method in ("temporal", "random_stratified"):
        report_dir = tmp_path / method / "report"
        assert (
            read_published(spark, str(report_dir), "metrics").first().split_method
            == method
        )
        assert (report_dir / "cross_validation").exists() == (method != "temporal")
    detector = riskloom.TableDetector.load(spark, f"{tmp_path}/random_stratified")
    assert detector.forests.feature_columns == list(models.CUSTOM_FEATURES[:-1])
    rescored = detector.score(
        load_table(spark, odd_data, "card_transactions")
    ).toPandas()
    assert test.merge(rescored, on=["row_id", "fraud_probability"]).shape[0] == len(
        test
    )


def test_trains_and_scores_csv_with_custom_schema(spark, tmp_path, capsys):
    df = spark.range(200).selectExpr(
        "id % 7 AS `size.in cm`",
        "id % 3 AS split",
        "int(id % 7 > 4) AS `is broken`",
        "TIMESTAMP_NTZ '2025-01-01' - make_dt_interval(0, id) AS seen",
    )
    export_csv(df.coalesce(1), f"{tmp_path}/in")
    args = [
        "train",
        "--data",
        f"{tmp_path}/in",
        "--output",
        f"{tmp_path}/model",
        "--trees",
        "4",
    ]
    args += [
        "--features",
        "size.in cm",
        "split",
        "nowhere",
        "--split-method",
        "temporal",
    ]
    assert cli.main([*args, "--label", "is broken"]) == 1
    assert cli.main([*args, "--label", "absent", "--time-column", "seen"]) == 1
    assert re.search("needs a time column.*absent", capsys.readouterr().err, re.DOTALL)
    assert cli.main([*args, "--label", "is broken", "--time-column", "seen"]) == 0
    metrics = read_published(spark, f"{tmp_path}/model/report", "metrics").first()
    assert (metrics.row_count, metrics.frauds, metrics.roc_auc) == (40, 10, 1)

    (tmp_path / "new.csv").write_text("size.in cm\n1\n6\n")
    scores = riskloom.score_table(
        spark, f"{tmp_path}/new.csv", f"{tmp_path}/model", str(tmp_path)
    )
    negative_score, positive_score = collect_column(
        scores, "fraud_probability", "row_id"
    )
    assert negative_score < 0.5 < positive_score
