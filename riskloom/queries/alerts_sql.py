"""Reference DuckDB SQL for the alert queries, written for clarity rather than scale."""

from riskloom.queries.scores_sql import SCORED, round_score_sql, safe_divide_sql


def raise_alerts_sql(last_alert_no: str) -> str:
    """Build SQL that raises alerts from the model outputs, numbered after ``last_alert_no``."""
    return f"""
    SELECT printf('ALT-%06d', {last_alert_no} + row_number() OVER (ORDER BY batch_id, output_no))
            AS alert_id,
        transaction_id, risk_level, hybrid_score, contributing_factors, scored_at AS created_at,
        'open' AS status, '' AS analyst_notes
    FROM {SCORED} WHERE hybrid_score >= 0.5"""


def _apply_feedback_sql(alerts: str) -> str:
    matching_feedback = "FROM alert_feedback f WHERE f.alert_id = a.alert_id"
    return f"""
    SELECT * REPLACE (
        coalesce((SELECT arg_max(f.status, feedback_no) {matching_feedback}), status) AS status,
        coalesce((SELECT arg_max(notes, feedback_no) {matching_feedback} AND notes <> ''), analyst_notes)
            AS analyst_notes)
    FROM {alerts} a"""


_RESOLUTION_AGGREGATES = f"""
    count(*) FILTER (status = 'confirmed_fraud') AS confirmed_frauds,
    count(*) FILTER (status = 'false_positive') AS false_positives,
    {safe_divide_sql("false_positives", "false_positives + confirmed_frauds")} AS false_positive_rate"""

RAISE_ALERTS = raise_alerts_sql(
    "(SELECT coalesce(max(alert_id[5:]::BIGINT), 0) FROM alerts)"
)

APPLY_ALERT_FEEDBACK = _apply_feedback_sql("alerts")

ALERT_LIFECYCLE = _apply_feedback_sql(f"(FROM alerts UNION ALL {RAISE_ALERTS})")

ALERT_REPORT = f"""
SELECT count(*) AS total_alerts, avg(hybrid_score) AS mean_score,
    median(hybrid_score) AS median_score, max(hybrid_score) AS max_score,
    min(hybrid_score) AS min_score, {_RESOLUTION_AGGREGATES}
FROM ({APPLY_ALERT_FEEDBACK})"""

EXPORT_ALERTS = f"SELECT * REPLACE ({round_score_sql('hybrid_score')}) FROM ({APPLY_ALERT_FEEDBACK})"

UNMATCHED_ALERT_FEEDBACK = """
SELECT DISTINCT * FROM alert_feedback WHERE alert_id NOT IN (SELECT alert_id FROM alerts)"""

OPEN_ALERTS = (
    f"SELECT * FROM ({APPLY_ALERT_FEEDBACK}) WHERE status IN ('open', 'investigating')"
)

ALERTS_BY_RISK = f"SELECT * FROM ({APPLY_ALERT_FEEDBACK}) WHERE risk_level = 'critical'"

ALERT_BREAKDOWN = f"""
SELECT CASE WHEN status IS NOT NULL THEN 'status'
            WHEN risk_level IS NOT NULL THEN 'risk_level' ELSE 'total' END AS dimension,
    coalesce(status, risk_level, 'all') AS dimension_value, count(*) AS alert_count
FROM ({APPLY_ALERT_FEEDBACK}) GROUP BY GROUPING SETS ((status), (risk_level), ())"""

TOP_ALERTS = f"""
SELECT row_number() OVER (ORDER BY hybrid_score DESC, alert_id[5:]::BIGINT)::INT AS rank_no,
    alert_id, transaction_id, hybrid_score, risk_level, status,
    coalesce(array_to_string(contributing_factors[:3], '; '), '') AS factors
FROM ({APPLY_ALERT_FEEDBACK}) QUALIFY rank_no <= 10"""

FALSE_POSITIVE_RATE_BY_FACTOR = f"""
SELECT factor, count(*) AS alert_count, {_RESOLUTION_AGGREGATES}
FROM (SELECT DISTINCT alert_id, status, unnest(contributing_factors) AS factor
      FROM ({APPLY_ALERT_FEEDBACK}))
GROUP BY factor"""

FALSE_POSITIVE_RATE_DAILY = f"""
SELECT as_of_date, {_RESOLUTION_AGGREGATES}
FROM (
    SELECT as_of_date, coalesce((
        SELECT arg_max(f.status, feedback_no) FROM alert_feedback f
        WHERE f.alert_id = a.alert_id AND updated_at::DATE <= as_of_date), a.status) AS status
    FROM (SELECT DISTINCT updated_at::DATE AS as_of_date FROM alert_feedback)
    LEFT JOIN alerts a ON true)
GROUP BY as_of_date"""

ALERT_COVERAGE = f"""
SELECT category AS merchant_category, count(*) AS payments,
    count(*) FILTER (alerted AND is_fraud = 1) AS frauds_caught,
    count(*) FILTER (NOT alerted AND is_fraud = 1) AS frauds_missed,
    count(*) FILTER (alerted AND is_fraud = 0) AS false_alerts,
    {safe_divide_sql("frauds_caught", "frauds_caught + false_alerts")} AS precision,
    {safe_divide_sql("frauds_caught", "frauds_caught + frauds_missed")} AS recall
FROM (
    SELECT DISTINCT transaction_id, coalesce(merchant_category, 'unknown') AS category, is_fraud,
        transaction_id IN (SELECT transaction_id FROM alerts) AS alerted
    FROM transactions)
GROUP BY category"""
