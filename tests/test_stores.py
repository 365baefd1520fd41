"""Test that stored state stays correct across reruns and incremental updates."""

from __future__ import annotations

import pytest

from riskloom import ConflictingBatchError
from riskloom.operators.alerts import ALERT_COLUMNS
from riskloom.queries import alerts, alerts_sql, scores, scores_sql
from riskloom.sources import logs, stores
from riskloom.sources.folders import list_committed_paths, read_published
from riskloom.sources.logs import IdempotentLog
from riskloom.sources.schemas import load_table
from riskloom.sources.stores import AlertStore, LocationStore
from tests.support import assert_matches_sql, assert_same_rows, run_sql, table, tuples


@pytest.mark.usefixtures("as_if_huge")
def test_log_appends_each_key_once_in_any_order(spark, tmp_path):
    log = IdempotentLog(spark, str(tmp_path), "batch_id")
    df = spark.range(120).selectExpr("id", "id % 4 AS batch_id")
    assert log.append(df.where("batch_id IN (0, 3)")).count() == 60
    assert log.append(df.where("batch_id IN (1, 3)")).count() == 30
    assert log.append(df.where("false")).count() == 0
    assert log.append(df).count() == 30
    assert_same_rows(tuples(log.read()), tuples(df))


def test_conflicting_batch_raises_once_and_is_quarantined(spark, tmp_path):
    log = IdempotentLog(spark, str(tmp_path), "batch_id")
    df = spark.range(20).selectExpr("id", "id DIV 10 AS batch_id")
    log.append(df.where("id < 5"))
    with pytest.raises(ConflictingBatchError, match="batch_id 0"):
        log.append(df.where("id >= 5"))
    assert log.append(df.where("id >= 5")).count() == 10
    assert_same_rows(tuples(log.conflicts()), tuples(df.where("id BETWEEN 5 AND 9")))
    assert_same_rows(tuples(log.read().union(log.conflicts())), tuples(df))


def test_log_compaction_preserves_rows_and_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(logs, "PARTS_PER_MERGE", 2)
    log = IdempotentLog(spark, str(tmp_path), "batch_id")
    df = spark.range(16).selectExpr("id", "nullif(id DIV 2, 3) AS batch_id")
    for batch in range(8):
        log.append(df.where(f"id DIV 2 = {batch}"))
    assert (
        log.append(df).isEmpty()
        and len(list_committed_paths(spark, str(tmp_path))) <= 3
    )
    assert_same_rows(tuples(log.read()), tuples(df))


def test_append_score_history_is_idempotent(spark, odd_data, tmp_path):
    scores.append_score_history(spark, odd_data, appends=3, output=str(tmp_path))
    original_files = {path: path.read_bytes() for path in tmp_path.glob("*/*.parquet")}
    rerun_df = scores.append_score_history(
        spark, odd_data, appends=1, output=str(tmp_path)
    )
    assert_matches_sql(rerun_df, scores_sql.APPEND_SCORE_HISTORY, odd_data)
    assert all(path.read_bytes() == content for path, content in original_files.items())


def test_rerun_after_interruption_does_not_duplicate_or_renumber_alerts(
    spark, odd_data, tmp_path
):
    alerts.raise_alerts(spark, odd_data, output=str(tmp_path))
    for _ in range(2):
        current_df = alerts.alert_lifecycle(spark, odd_data, str(tmp_path))
        assert_matches_sql(current_df, alerts_sql.ALERT_LIFECYCLE, odd_data)

    unmatched_sql = f"""SELECT DISTINCT * FROM alert_feedback
        WHERE alert_id NOT IN (SELECT alert_id FROM ({alerts_sql.ALERT_LIFECYCLE}))"""
    unmatched_df = AlertStore(spark, f"{tmp_path}/store").unmatched_feedback()
    assert_matches_sql(unmatched_df, unmatched_sql, odd_data)
    summary = read_published(spark, f"{tmp_path}/report", "alert_summary").first()
    assert (
        summary.total_alerts == current_df.count() and summary.generated_at is not None
    )


def test_feedback_merge_is_unaffected_by_reverse_order_and_compaction(
    spark, odd_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "WRITES_BEFORE_FOLDING", 2)
    store = alerts.working_store(spark, odd_data, str(tmp_path))
    feedback_df = load_table(spark, odd_data, "alert_feedback")
    for start in (450, 300, 150, 0):
        store.merge_feedback(
            feedback_df.where(f"feedback_no BETWEEN {start} AND {start + 200}")
        )
    assert len(list_committed_paths(spark, f"{tmp_path}/store/updates")) == 2
    current_df = store.current().select(*ALERT_COLUMNS)
    assert_matches_sql(current_df, alerts_sql.APPLY_ALERT_FEEDBACK, odd_data)


def test_merge_feedback_rejects_unknown_status_and_merges_valid_rows(
    spark, odd_data, tmp_path
):
    store = alerts.working_store(spark, odd_data, str(tmp_path))
    feedback_df = load_table(spark, odd_data, "alert_feedback").replace(
        "dismissed", "gone", "status"
    )
    store.merge_feedback(feedback_df)
    rejected_df = feedback_df.where("status = 'gone'").distinct()
    assert_same_rows(tuples(store.rejected_feedback()), tuples(rejected_df))
    valid_cte = (
        "WITH alert_feedback AS (FROM main.alert_feedback WHERE status <> 'dismissed')"
    )
    expected_sql = f"{valid_cte} FROM ({alerts_sql.APPLY_ALERT_FEEDBACK})"
    assert_matches_sql(store.current().select(*ALERT_COLUMNS), expected_sql, odd_data)


def test_early_feedback_is_applied_once_alert_is_raised(spark, odd_data, tmp_path):
    store = alerts.working_store(spark, odd_data, str(tmp_path))
    store.merge_feedback(load_table(spark, odd_data, "alert_feedback"))
    pending_alert_filter = "alert_id = 'ALT-1000020'"
    assert not store.unmatched_feedback().where(pending_alert_filter).isEmpty()
    store.raise_alerts(scores.load_scores(spark, odd_data), "output_no")
    assert store.unmatched_feedback().where(pending_alert_filter).isEmpty()
    assert_matches_sql(
        store.current().select(*ALERT_COLUMNS), alerts_sql.ALERT_LIFECYCLE, odd_data
    )


def test_alert_threshold_and_risk_level_are_configurable(spark, odd_data):
    expected = run_sql(
        f"SELECT count(*) FROM {scores_sql.SCORED} WHERE hybrid_score >= 0.2", odd_data
    )
    assert [(alerts.raise_alerts(spark, odd_data, threshold=0.2).count(),)] == expected[
        1
    ]
    assert set(
        tuples(alerts.alerts_by_risk(spark, odd_data, "low").select("risk_level"))
    ) == {("low",)}
    with pytest.raises(ValueError, match="risk level"):
        alerts.alerts_by_risk(spark, odd_data, "severe")


def test_location_refit_is_idempotent(spark, odd_data, tmp_path):
    store = LocationStore(spark, str(tmp_path))
    store.fit(load_table(spark, odd_data, "transactions"))
    snapshots = []
    for _ in range(2):
        store.refit(load_table(spark, odd_data, "new_transactions"))
        snapshots.append(tuples(store.read().drop("outcome")))
    assert_same_rows(*snapshots)


def test_location_refit_writes_only_customers_in_batch(spark, tmp_path, monkeypatch):
    def make_payments(*customer_locations):
        return table(
            spark, map(tuple, customer_locations), "customer_id STRING, location STRING"
        )

    monkeypatch.setattr(stores, "WRITES_BEFORE_FOLDING", 3)
    store = LocationStore(spark, str(tmp_path))
    store.fit(make_payments("a1", "a2", "b1", "c1"))
    for batch in (["a3"], ["b2", "d1"], ["a4", "a5"], ["b3", "e1"]):
        store.refit(make_payments(*batch))
        assert spark.read.parquet(
            list_committed_paths(spark, str(tmp_path))[-1]
        ).count() == len(batch)
    expected = [
        "a 4 kept",
        "a 5 kept",
        "b 3 replaced",
        "c 1 kept",
        "d 1 kept",
        "e 1 inserted",
    ]
    assert sorted(map(" ".join, tuples(store.read()))) == expected
