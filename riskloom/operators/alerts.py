"""Alert creation, analyst feedback merging, and monitoring metrics for both."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, desc, expr

from riskloom.functions.expressions import add_columns, flag, alias_expressions
from riskloom.functions.numeric import share
from riskloom.functions.risk import DEFAULT_POLICY, RISK_LEVELS, RiskPolicy
from riskloom.operators.cleaning import fill_missing_names
from riskloom.operators.ordering import (
    SortKeys,
    number_rows,
    top_n_rows,
    with_running_totals,
)
from riskloom.operators.quantiles import MEDIAN, MEDIAN_RANK, order_statistics
from riskloom.operators.skew import LookupTable

STATUSES = ("open", "investigating", "confirmed_fraud", "false_positive", "dismissed")
HAS_KNOWN_STATUS = f"((status IN {STATUSES}) IS TRUE)"
ALERT_COLUMNS = (
    "alert_id",
    "transaction_id",
    "risk_level",
    "hybrid_score",
    "contributing_factors",
    "created_at",
    "status",
    "analyst_notes",
)

# An alert ID is a prefix plus a sequence number, zero-padded to at least six digits.
ID_FORMAT = "ALT-%06d"
ALERT_NUMBER = "bigint(substring_index(alert_id, '-', -1))"

_VERDICTS = {"confirmed_frauds": "confirmed_fraud", "false_positives": "false_positive"}
_VERDICT_COUNTS = {
    name: f"count_if(status = '{status}')" for name, status in _VERDICTS.items()
}

# False positives as a fraction of alerts with a verdict; excludes dismissed and unresolved alerts.
_FALSE_POSITIVE_RATE = {
    "false_positive_rate": share(
        "false_positives", "false_positives + confirmed_frauds"
    )
}


def utc_now() -> str:
    """Return the current UTC time as a SQL literal, so all tasks and retries see the same value."""
    return f"TIMESTAMP_NTZ '{datetime.now(UTC):%Y-%m-%d %H:%M:%S.%f}'"


def with_alert_ids(
    scores: DataFrame,
    sort_keys: SortKeys,
    policy: RiskPolicy = DEFAULT_POLICY,
    start: int = 1,
) -> DataFrame:
    """Assign consecutive alert IDs to rows that meet the alert threshold; other rows get null."""
    numbered = number_rows(
        scores.where(policy.raises_alert()), sort_keys, "_number", start
    ).rows
    alerting = add_columns(
        numbered, {"alert_id": f"format_string('{ID_FORMAT}', _number)"}
    )
    non_alerting = scores.where(f"{policy.raises_alert()} IS NOT TRUE")
    return alerting.drop("_number").unionByName(non_alerting, allowMissingColumns=True)


def create_alerts(
    scores: DataFrame, created_at: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Create an open alert with empty notes for each scored row that has an ``alert_id``."""
    initial_values = {
        "created_at": created_at,
        "status": "'open'",
        "analyst_notes": "''",
    }
    return add_columns(scores.where("alert_id IS NOT NULL"), initial_values).select(
        *ALERT_COLUMNS, *keep
    )


def latest_updates(feedback: DataFrame) -> DataFrame:
    """Aggregate feedback to one row per alert, with its latest status and latest non-empty note.

    Results can be unioned and re-aggregated; ordering and duplicates do not affect the output.
    """
    if "notes_no" not in feedback.columns:
        feedback = add_columns(
            feedback, {"notes_no": "IF(notes <> '', feedback_no, NULL)"}
        )
    agg_exprs = {
        "feedback_no": "max(feedback_no)",
        "status": "max_by(status, feedback_no)",
        "notes_no": "max(notes_no)",
        "notes": "max_by(notes, notes_no)",
    }
    return feedback.groupBy("alert_id").agg(*alias_expressions(agg_exprs))


def apply_feedback(alerts: DataFrame, feedback: DataFrame) -> DataFrame:
    """Apply the latest feedback to alerts and add ``last_feedback_no``. Unknown IDs are ignored."""
    updates = latest_updates(feedback).selectExpr(
        "alert_id",
        "status AS _status",
        "notes AS _notes",
        "feedback_no AS last_feedback_no",
    )
    update_exprs = {
        "status": "coalesce(_status, status)",
        "analyst_notes": "coalesce(_notes, analyst_notes)",
    }
    return add_columns(alerts.join(updates, "alert_id", "left"), update_exprs).drop(
        "_status", "_notes"
    )


def unmatched_feedback(alerts: DataFrame, feedback: DataFrame) -> DataFrame:
    """Return the distinct feedback rows whose ``alert_id`` matches no alert."""
    referenced_ids = feedback.select("alert_id").distinct()
    # Semi-join first so that a small feedback batch can be checked without shuffling the alerts.
    matched_ids = alerts.select("alert_id").join(referenced_ids, "alert_id", "semi")
    unmatched_ids = referenced_ids.join(matched_ids, "alert_id", "anti").selectExpr(
        "*", "true AS _unknown"
    )
    flagged = LookupTable.build(unmatched_ids).attach(feedback, ["alert_id"])
    return flagged.where("_unknown").drop("_unknown").distinct()


def filter_unresolved(alerts: DataFrame) -> DataFrame:
    """Return the alerts that are open or under investigation."""
    return alerts.where("status IN ('open', 'investigating')")


def filter_by_risk_level(alerts: DataFrame, level: str) -> DataFrame:
    """Return the alerts with exactly the given risk level."""
    if level not in RISK_LEVELS:
        raise ValueError(
            f"The risk level is one of {', '.join(RISK_LEVELS)}, not {level!r}"
        )
    return alerts.where(f"risk_level = '{level}'")


def alert_summary(alerts: DataFrame) -> DataFrame:
    """Return one row with alert counts, score statistics and the false positive rate."""
    score_aggs = {
        "mean_score": "avg(hybrid_score)",
        "max_score": "max(hybrid_score)",
        "min_score": "min(hybrid_score)",
    }
    stats = order_statistics(
        alerts,
        "hybrid_score",
        {"median": MEDIAN_RANK},
        aggregates=score_aggs | _VERDICT_COUNTS,
    )
    summary = stats.selectExpr(
        "row_count AS total_alerts",
        "mean_score",
        f"{MEDIAN} AS median_score",
        "max_score",
        "min_score",
        *_VERDICTS,
    )
    return add_columns(summary, _FALSE_POSITIVE_RATE)


def alert_breakdown(alerts: DataFrame) -> DataFrame:
    """Count alerts by status, by risk level and in total."""
    counts = alerts.groupBy("status", "risk_level").count()
    unpivoted = counts.selectExpr(
        """stack(3, 'status', status, 'risk_level', risk_level, 'total', 'all')
           AS (dimension, dimension_value)""",
        "count",
    )
    return (
        unpivoted.union(alerts.sparkSession.sql("SELECT 'total', 'all', 0L"))
        .groupBy("dimension", "dimension_value")
        .agg(*alias_expressions({"alert_count": "sum(count)"}))
    )


def top_alerts(alerts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the highest-scoring alerts with their first three factors, oldest first on ties."""
    ranked = top_n_rows(alerts, [desc("hybrid_score"), expr(ALERT_NUMBER)], limit)
    factors_expr = "array_join(slice(contributing_factors, 1, 3), '; ') AS factors"
    output_columns = (
        "rank_no",
        "alert_id",
        "transaction_id",
        "hybrid_score",
        "risk_level",
        "status",
    )
    return ranked.selectExpr(*output_columns, factors_expr)


def false_positives_by_factor(alerts: DataFrame) -> DataFrame:
    """Compute verdict counts and the false positive rate for each contributing factor."""
    exploded = alerts.selectExpr(
        "explode(array_distinct(contributing_factors)) AS factor", "status"
    )
    counts = exploded.groupBy("factor").agg(
        *alias_expressions({"alert_count": "count(*)"} | _VERDICT_COUNTS)
    )
    return add_columns(counts, _FALSE_POSITIVE_RATE)


def false_positives_by_day(alerts: DataFrame, feedback: DataFrame) -> DataFrame:
    """Compute end-of-day verdict counts and the false positive rate for each day with feedback.

    The counts are running totals of status change deltas, which avoids expanding the alerts to
    one row per alert per day.
    """
    daily_updates = (
        add_columns(feedback, {"as_of_date": "date(updated_at)"})
        .groupBy("alert_id", "as_of_date")
        .agg(*alias_expressions({"latest": "max(struct(feedback_no, status))"}))
    )
    alert_window = "OVER (PARTITION BY alert_id ORDER BY as_of_date)"
    transitions = add_columns(
        daily_updates.join(alerts.select("alert_id", "status"), "alert_id", "left"),
        {"after": f"IF(status IS NULL, NULL, (max(latest) {alert_window}).status)"},
        {"before": f"coalesce(lag(after) {alert_window}, status)"},
    )
    # Seed the running totals with the stored statuses, using a null date that sorts first.
    baseline = alerts.selectExpr("date(NULL)", "status", "string(NULL)")
    delta_exprs = {
        f"_{name}": f"""sum({flag(f"after = '{status}'")} - {flag(f"before = '{status}'")})"""
        for name, status in _VERDICTS.items()
    }
    daily_deltas = (
        transitions.select("as_of_date", "after", "before")
        .union(baseline)
        .groupBy("as_of_date")
        .agg(*alias_expressions(delta_exprs))
    )
    running_aggs = {name: ("sum", f"_{name}") for name in _VERDICTS}
    cumulative = with_running_totals(
        daily_deltas, [asc_nulls_first("as_of_date")], running_aggs
    )
    daily_totals = cumulative.where("as_of_date IS NOT NULL").select(
        "as_of_date", *_VERDICTS
    )
    return add_columns(daily_totals, _FALSE_POSITIVE_RATE)


def alert_coverage(payments: DataFrame, alerts: DataFrame) -> DataFrame:
    """Compute detected and missed fraud counts, precision and recall per merchant category."""
    labels = fill_missing_names(payments).select(
        "transaction_id", "merchant_category", "is_fraud"
    )
    alerted = alerts.selectExpr("transaction_id", "true AS alerted").distinct()
    count_exprs = {
        "payments": "count(*)",
        "frauds_caught": "count_if(alerted AND is_fraud = 1)",
        "frauds_missed": "count_if(alerted IS NULL AND is_fraud = 1)",
        "false_alerts": "count_if(alerted AND is_fraud = 0)",
    }
    rate_exprs = {
        "precision": share("frauds_caught", "frauds_caught + false_alerts"),
        "recall": share("frauds_caught", "frauds_caught + frauds_missed"),
    }
    joined = labels.dropDuplicates(["transaction_id"]).join(
        alerted, "transaction_id", "left"
    )
    return add_columns(
        joined.groupBy("merchant_category").agg(*alias_expressions(count_exprs)),
        rate_exprs,
    )
