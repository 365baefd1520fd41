"""Backfill queries that replay tables through the streaming jobs and return the stored output."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.payment_features import RULE_FEATURES, PaymentFeatures
from riskloom.models.training_settings import DEFAULT_TRAINING, TrainingSettings
from riskloom.operators.alerts import ALERT_COLUMNS
from riskloom.queries.alerts import working_store
from riskloom.queries.features import fit_and_save_feature_state
from riskloom.queries.models import train_and_save_payment_model
from riskloom.runtime import new_output_path
from riskloom.sources.folders import read_published
from riskloom.sources.schemas import load_table
from riskloom.sources.stores import AlertStore
from riskloom.streaming import alerting, scoring, velocity
from riskloom.streaming.deliveries import StartJob, backfill

# SQL expression that defines the arrival order of each table's rows.
_ARRIVAL_ORDER_EXPRS = {
    "score_requests": "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', received_at)",
    "alert_feedback": "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', updated_at)",
    "new_transactions": "batch_id",
    "model_outputs": "batch_id",
}


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings = DEFAULT_TRAINING,
    output: str | None = None,
) -> DataFrame:
    """Train on historical data, then score each valid request independently."""
    folder = output or new_output_path(spark, "request-scores")
    train_and_save_payment_model(spark, data_dir, f"{folder}/model", settings)
    job = partial(scoring.score_requests, model_folder=f"{folder}/model", folder=folder)
    _backfill(spark, data_dir, "score_requests", folder, job)
    return read_published(spark, folder, "scores")


def stream_request_factors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute risk factors for each valid request independently, using the historical profile."""
    folder = output or new_output_path(spark, "request-factors")
    profile = fit_and_save_feature_state(
        spark, data_dir, PaymentFeatures(only=RULE_FEATURES), folder
    )
    job = partial(scoring.explain_requests, profile=profile, folder=folder)
    _backfill(spark, data_dir, "score_requests", folder, job)
    return read_published(spark, folder, "factors")


def stream_score_batches(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings = DEFAULT_TRAINING,
    output: str | None = None,
) -> DataFrame:
    """Train on historical data, then score each incoming batch of payments independently."""
    folder = output or new_output_path(spark, "batch-scores")
    train_and_save_payment_model(spark, data_dir, f"{folder}/model", settings)
    job = partial(scoring.score_batches, model_folder=f"{folder}/model", folder=folder)
    _backfill(spark, data_dir, "new_transactions", folder, job)
    return read_published(spark, folder, "scores")


def stream_velocity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute rolling amount statistics for new payments, keeping state across batches."""
    folder = output or new_output_path(spark, "velocity")
    job = partial(velocity.track_velocity, folder=folder)
    _backfill(spark, data_dir, "new_transactions", folder, job)
    return read_published(spark, folder, "velocity").drop("batch_id")


def stream_score_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the running score statistics after streaming all logged model outputs."""
    folder = output or new_output_path(spark, "statistics")
    job = partial(scoring.track_statistics, folder=folder)
    _backfill(spark, data_dir, "model_outputs", folder, job)
    return read_published(spark, folder, "statistics")


def stream_raise_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the alerts raised by logged model outputs, starting from an empty alert store."""
    folder = output or new_output_path(spark, "alerts")
    store = AlertStore(spark, f"{folder}/store")
    job = partial(alerting.raise_alerts, store=store, folder=folder)
    _backfill(spark, data_dir, "model_outputs", folder, job)
    return store.current().select(*ALERT_COLUMNS)


def stream_alert_feedback(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each alert's status and notes after merging all feedback into the store."""
    folder = output or new_output_path(spark, "alerts")
    store = working_store(spark, data_dir, folder)
    job = partial(alerting.merge_feedback, store=store, folder=folder)
    _backfill(spark, data_dir, "alert_feedback", folder, job)
    return store.current().select(
        "alert_id", "status", "analyst_notes", "last_feedback_no"
    )


def _backfill(
    spark: SparkSession, data_dir: str, table: str, folder: str, job: StartJob
) -> None:
    backfill(
        load_table(spark, data_dir, table),
        _ARRIVAL_ORDER_EXPRS[table],
        f"{folder}/landing",
        job,
    )
