"""Test that streaming matches batch results across micro-batch boundaries and restarts."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from riskloom import AlertStore, PaymentDetector, read_published
from riskloom.functions.expressions import add_columns
from riskloom.operators.alerts import ALERT_COLUMNS
from riskloom.queries import features_sql, streams, streams_sql
from riskloom.queries.alerts import working_store
from riskloom.sources import stores
from riskloom.sources.folders import list_committed_paths
from riskloom.sources.requests import requests_to_payments, parse_requests
from riskloom.sources.schemas import load_table
from riskloom.streaming import alerting, scoring, velocity
from riskloom.streaming.deliveries import backfill, write_delivery, read_deliveries
from tests.support import (
    QUICK_TRAINING,
    assert_blended_scores,
    assert_matches_sql,
    assert_same_rows,
    collect_column,
    count_spark_jobs,
    tuples,
)


def backfill_with_restarts(df, order_expr, folder, start_query, deliveries=3):
    """Backfill, simulating a crash between each trigger's writes and its checkpoint commit."""

    def run_and_replay(stream_df):
        start_query(stream_df).awaitTermination()
        commits_dir = folder / "checkpoint" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in commits_dir.iterdir():
            if path.name in (str(last_batch_id), f".{last_batch_id}.crc"):
                path.unlink()
        return start_query(stream_df)

    backfill(df, order_expr, f"{folder}/landing", run_and_replay, deliveries)


def test_alert_ids_have_no_gaps_or_duplicates(spark, odd_data, tmp_path):
    store = AlertStore(spark, f"{tmp_path}/store")
    job = partial(alerting.raise_alerts, store=store, folder=str(tmp_path))
    backfill_with_restarts(
        load_table(spark, odd_data, "model_outputs"), "batch_id", tmp_path, job
    )
    alerts_df = store.current().select(*ALERT_COLUMNS)
    assert_matches_sql(alerts_df, streams_sql.STREAM_RAISE_ALERTS, odd_data)


def test_statistics_count_rows_exactly_once_with_out_of_order_batches(
    spark, odd_data, tmp_path
):
    job = partial(scoring.track_statistics, folder=str(tmp_path))
    backfill_with_restarts(
        load_table(spark, odd_data, "model_outputs"), "-batch_id", tmp_path, job
    )
    stats_df = read_published(spark, str(tmp_path), "statistics")
    assert_matches_sql(stats_df, streams_sql.STREAM_SCORE_STATISTICS, odd_data)


def test_interrupted_backfill_can_be_rerun(spark, odd_data, tmp_path):
    outputs_df = load_table(spark, odd_data, "model_outputs")
    write_delivery(outputs_df.where("batch_id = 1"), f"{tmp_path}/landing")
    alerts_df = streams.stream_raise_alerts(spark, odd_data, str(tmp_path))
    assert_matches_sql(alerts_df, streams_sql.STREAM_RAISE_ALERTS, odd_data)


def test_batch_split_across_triggers_fails_query(spark, odd_data, tmp_path):
    outputs_df = load_table(spark, odd_data, "model_outputs").where("batch_id = 1")
    outputs_df.repartition(2).write.parquet(f"{tmp_path}/in")
    reader = spark.readStream.schema(outputs_df.schema).option("maxFilesPerTrigger", 1)
    with pytest.raises(
        StreamingQueryException, match="batch_id 1 came again with other rows"
    ):
        scoring.track_statistics(
            reader.parquet(f"{tmp_path}/in"), str(tmp_path)
        ).awaitTermination()


def test_spark_job_count_per_trigger_does_not_grow(spark, odd_data, tmp_path):
    store = AlertStore(spark, f"{tmp_path}/store")
    landing_dir = f"{tmp_path}/landing"
    output_df = load_table(spark, odd_data, "model_outputs").where(
        "transaction_id = 'lone'"
    )

    def process_deliveries():
        stream_df = read_deliveries(spark, landing_dir, output_df.schema)
        alerting.raise_alerts(stream_df, store, str(tmp_path)).awaitTermination()

    job_counts = {}
    for batch in range(1, 31):
        exprs = {
            "batch_id": f"{batch}L",
            "fraud_probability": f"double({batch in (1, 10, 20)})",
        }
        write_delivery(add_columns(output_df, exprs), landing_dir)
        job_counts[batch] = count_spark_jobs(spark, process_deliveries)
    assert job_counts[30] <= job_counts[3]
    assert collect_column(store.current(), "alert_id", "alert_id") == [
        f"ALT-00000{n}" for n in (1, 2, 3)
    ]
    # The first 16 triggers have been compacted, and triggers without alerts wrote no alert table.
    assert len(list_committed_paths(spark, f"{tmp_path}/store/raised")) == 2
    tables = [
        path
        for path in tmp_path.glob("store/raised/0*")
        if not path.name.endswith("-keys")
    ]
    assert len(tables) == 4


def test_merge_feedback_handles_reverse_arrival_order(spark, odd_data, tmp_path):
    store = working_store(spark, odd_data, str(tmp_path))
    job = partial(alerting.merge_feedback, store=store, folder=str(tmp_path))
    backfill_with_restarts(
        load_table(spark, odd_data, "alert_feedback"), "-feedback_no", tmp_path, job
    )
    current_df = store.current().select(
        "alert_id", "status", "analyst_notes", "last_feedback_no"
    )
    assert_matches_sql(current_df, streams_sql.STREAM_ALERT_FEEDBACK, odd_data)


def test_velocity_state_persists_across_batches_restarts_and_compaction(
    spark, odd_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "WRITES_BEFORE_FOLDING", 3)
    payments_df = load_table(spark, odd_data, "new_transactions")
    job = partial(velocity.track_velocity, folder=str(tmp_path))
    backfill_with_restarts(payments_df, "batch_id", tmp_path, job, deliveries=8)
    velocity_df = read_published(spark, str(tmp_path), "velocity").drop("batch_id")
    assert_matches_sql(velocity_df, streams_sql.STREAM_VELOCITY, odd_data)


def test_velocity_recovers_from_failure_between_output_and_state_writes(
    spark, odd_data, tmp_path, monkeypatch
):
    payments_df = load_table(spark, odd_data, "new_transactions")
    landing_dir = f"{tmp_path}/landing"

    def process_deliveries():
        stream_df = read_deliveries(spark, landing_dir, payments_df.schema)
        velocity.track_velocity(stream_df, str(tmp_path)).awaitTermination()

    def fail_state_write(*_):
        raise OSError("made-up failure")

    write_delivery(payments_df.where("batch_id <= 2"), landing_dir)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(velocity, "append_changes", fail_state_write)
        process_deliveries()
    write_delivery(payments_df.where("batch_id > 2"), landing_dir)
    process_deliveries()
    velocity_df = read_published(spark, str(tmp_path), "velocity").drop("batch_id")
    assert_matches_sql(velocity_df, streams_sql.STREAM_VELOCITY, odd_data)


def test_running_query_processes_new_deliveries(spark, odd_data, tmp_path):
    outputs_df = load_table(spark, odd_data, "model_outputs")
    landing_dir = f"{tmp_path}/landing"
    stream_df = read_deliveries(spark, landing_dir, outputs_df.schema)
    query = scoring.track_statistics(stream_df, str(tmp_path), every="100 milliseconds")
    try:
        for batch_filter in ("batch_id = 1", "batch_id <= 3", "true"):
            write_delivery(outputs_df.where(batch_filter), landing_dir)
            query.processAllAvailable()
            stats = read_published(spark, str(tmp_path), "statistics").first()
            assert stats.total == outputs_df.where(batch_filter).count()
    finally:
        query.stop()


def test_requests_are_scored_once_despite_late_duplicates(
    spark, odd_data, tiny_model, tmp_path
):
    requests_df = load_table(spark, odd_data, "score_requests")
    job = partial(scoring.score_requests, model_folder=tiny_model, folder=str(tmp_path))
    backfill_with_restarts(
        requests_df.where("request_id % 2 = 0"),
        "request_id",
        tmp_path,
        job,
        deliveries=1,
    )
    backfill(requests_df, "request_id", f"{tmp_path}/landing", job, deliveries=1)

    parsed_df = parse_requests(requests_df)
    expected_df = PaymentDetector.load(spark, tiny_model).score_alone(
        requests_to_payments(parsed_df)
    )
    assert_same_rows(
        tuples(read_published(spark, str(tmp_path), "scores")), tuples(expected_df)
    )
    quarantined_df = read_published(spark, str(tmp_path), "quarantine")
    assert quarantined_df.count() == parsed_df.where("NOT is_valid").count() > 0


def test_scored_requests_include_their_contributing_factors(spark, tiny_data):
    scores_df = streams.stream_score_requests(spark, tiny_data, QUICK_TRAINING)
    factors_df = scores_df.select(
        "request_id", "transaction_id", "contributing_factors"
    )
    assert_matches_sql(factors_df, streams_sql.STREAM_REQUEST_FACTORS, tiny_data)
    assert_blended_scores(scores_df.toPandas())


def test_batches_in_same_trigger_are_scored_independently(spark, odd_data, tmp_path):
    scores_df = streams.stream_score_batches(
        spark, odd_data, QUICK_TRAINING, str(tmp_path)
    )
    factors_df = scores_df.select(
        "arrival_no", "transaction_id", "contributing_factors"
    )
    assert_matches_sql(factors_df, features_sql.PER_BATCH_RISK_FACTORS, odd_data)
    assert set(scores_df.toPandas().groupby("batch_id").anomaly_score.max()) == {1}

    batch_df = load_table(spark, odd_data, "new_transactions").where("batch_id = 5")
    expected_df = PaymentDetector.load(spark, f"{tmp_path}/model").score(batch_df)
    assert_same_rows(tuples(scores_df.where("batch_id = 5")), tuples(expected_df))
