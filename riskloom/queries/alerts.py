"""Queries that update, list, export and monitor alerts and analyst feedback."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.risk import DEFAULT_POLICY, RiskPolicy
from riskloom.operators import alerts
from riskloom.plans import alerting
from riskloom.queries.scores import load_scores
from riskloom.runtime import run_concurrently, new_output_path
from riskloom.sources import exports
from riskloom.sources.folders import publish, read_published
from riskloom.sources.schemas import load_table
from riskloom.sources.stores import AlertStore


def working_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> AlertStore:
    """Open the alert store under ``output``, seeding it from the ``alerts`` table if empty."""
    store = AlertStore(spark, f"{output or new_output_path(spark, 'alerts')}/store")
    store.start_from(load_table(spark, data_dir, "alerts"))
    return store


def raise_alerts(
    spark: SparkSession,
    data_dir: str,
    threshold: float = DEFAULT_POLICY.alert_threshold,
    output: str | None = None,
) -> DataFrame:
    """Store alerts for logged scores that reach ``threshold`` and return only the new alerts."""
    store, scores = run_concurrently(
        spark,
        partial(working_store, spark, data_dir, output),
        partial(load_scores, spark, data_dir),
    )
    return store.raise_alerts(
        scores, "output_no", RiskPolicy(alert_threshold=threshold)
    )


def apply_alert_feedback(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge all feedback into the store and return the current alerts."""
    store = working_store(spark, data_dir, output)
    store.merge_feedback(_load_feedback(spark, data_dir))
    return store.current().select(*alerts.ALERT_COLUMNS)


def alert_lifecycle(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Raise new alerts, merge all feedback, write the ``report`` and return the current alerts."""
    output = output or new_output_path(spark, "alerts")
    current_alerts = alerting.update_alert_store(
        working_store(spark, data_dir, output),
        load_table(spark, data_dir, "model_outputs"),
        _load_feedback(spark, data_dir),
        f"{output}/report",
    )
    return current_alerts.select(*alerts.ALERT_COLUMNS)


def alert_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the report on the current alerts and return its summary row."""
    output = output or new_output_path(spark, "alert-report")
    publish(spark, output, alerting.alert_report(_current(spark, data_dir)))
    return read_published(spark, output, "alert_summary").drop("generated_at")


def export_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the current alerts as JSON Lines and read the export back."""
    output_dir = output or new_output_path(spark, "alert-export")
    return exports.export_alerts(_current(spark, data_dir), output_dir)


def unmatched_alert_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feedback that a merge would drop because it matches no stored alert."""
    stored_alerts = load_table(spark, data_dir, "alerts")
    return alerts.unmatched_feedback(stored_alerts, _load_feedback(spark, data_dir))


def open_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unresolved alerts."""
    return alerts.filter_unresolved(_current(spark, data_dir))


def alerts_by_risk(
    spark: SparkSession, data_dir: str, level: str = "critical"
) -> DataFrame:
    """Return the current alerts with the given risk level."""
    return alerts.filter_by_risk_level(_current(spark, data_dir), level)


def alert_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current alerts by status, by risk level and in total."""
    return alerts.alert_breakdown(_current(spark, data_dir))


def top_alerts(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the highest-scoring alerts with their current status and leading risk factors."""
    return alerts.top_alerts(_current(spark, data_dir), count)


def false_positive_rate_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute resolution counts and the false positive rate per contributing factor."""
    return alerts.false_positives_by_factor(_current(spark, data_dir))


def false_positive_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the false positive rate as of the end of each day that has feedback."""
    stored_alerts = load_table(spark, data_dir, "alerts")
    return alerts.false_positives_by_day(stored_alerts, _load_feedback(spark, data_dir))


def alert_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical frauds caught and missed by the stored alerts, per merchant category."""
    history = load_table(spark, data_dir, "transactions")
    return alerts.alert_coverage(history, load_table(spark, data_dir, "alerts"))


def _load_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "alert_feedback")


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    stored_alerts = load_table(spark, data_dir, "alerts")
    return alerts.apply_feedback(stored_alerts, _load_feedback(spark, data_dir)).select(
        *alerts.ALERT_COLUMNS
    )
