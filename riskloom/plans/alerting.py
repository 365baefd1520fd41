"""Update the alert store and build the analyst report."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.functions.risk import DEFAULT_POLICY, RiskPolicy
from riskloom.operators import alerts
from riskloom.operators.scores import blend_scores
from riskloom.runtime import scratch_scope
from riskloom.sources.folders import publish
from riskloom.sources.stores import AlertStore


def alert_report(current_alerts: DataFrame) -> dict[str, DataFrame]:
    """Return the timestamped summary, counts by status and level, and the top ten alerts."""
    generated_at = f"{alerts.utc_now()} AS generated_at"
    return {
        "alert_summary": alerts.alert_summary(current_alerts).selectExpr(
            "*", generated_at
        ),
        "alert_breakdown": alerts.alert_breakdown(current_alerts),
        "top_alerts": alerts.top_alerts(current_alerts),
    }


@scratch_scope()
def update_alert_store(
    store: AlertStore,
    outputs: DataFrame,
    feedback: DataFrame,
    report_folder: str,
    policy: RiskPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Raise alerts from logged model outputs, merge feedback and write the report.

    Alerts are raised first so feedback also applies to new ones. Returns the current alerts.
    """
    store.raise_alerts(blend_scores(outputs, ["batch_id"], policy), "output_no", policy)
    store.merge_feedback(feedback)
    current_alerts = store.current()
    publish(outputs.sparkSession, report_folder, alert_report(current_alerts))
    return current_alerts
