"""DuckDB reference SQL for score and evaluation queries, written for clarity rather than scale."""

from riskloom.queries.datasets_sql import histogram_sql


def safe_divide_sql(numerator: str, denominator: str) -> str:
    """Return SQL for ``numerator / denominator`` that yields 0 when the denominator is zero."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def round_score_sql(column: str) -> str:
    """Return SQL that rounds ``column`` to the four decimal places used for published scores."""
    return f"printf('%.4f', {column})::DOUBLE AS {column}"


def _risk_level_sql(
    score: str, medium: str = "0.3", high: str = "0.5", critical: str = "0.7"
) -> str:
    return f"""CASE WHEN {score} >= {critical} THEN 'critical' WHEN {score} >= {high} THEN 'high'
        WHEN {score} >= {medium} THEN 'medium' ELSE 'low' END"""


SCORED = f"""(
SELECT *, 0.7::DOUBLE * fraud_probability + 0.3::DOUBLE * anomaly_score AS hybrid_score,
    {_risk_level_sql("hybrid_score")} AS risk_level
FROM (
    SELECT *, 1 - (raw_anomaly - min(raw_anomaly) OVER batch)
        / (max(raw_anomaly) OVER batch - min(raw_anomaly) OVER batch + 1e-10) AS anomaly_score
    FROM model_outputs WINDOW batch AS (PARTITION BY batch_id)))"""


def _threshold_metrics_sql(score: str) -> str:
    return f"""(
    SELECT threshold, hits, others, row_number() OVER falling AS point_no,
        sum(hits) OVER falling AS tp, sum(others) OVER falling AS fp,
        sum(hits) OVER () AS frauds, sum(others) OVER () AS legitimate,
        tp / (tp + fp) AS precision, if(frauds = 0, 1, tp / frauds) AS recall,
        2 * precision * recall / (precision + recall + 1e-10) AS f1
    FROM (
        SELECT {score} AS threshold, sum(is_fraud) AS hits, sum(1 - is_fraud) AS others
        FROM {SCORED} WHERE is_fraud IS NOT NULL GROUP BY ALL)
    WINDOW falling AS (ORDER BY threshold DESC))"""


def _auc_metrics_sql(score: str) -> str:
    from_clause = (
        f"FROM {_threshold_metrics_sql(score)} WHERE frauds > 0 AND legitimate > 0"
    )
    return f"""
    (SELECT sum(hits * (legitimate - fp + others / 2) / frauds / legitimate) {from_clause}) AS roc_auc,
    (SELECT sum(hits * precision / frauds) {from_clause}) AS pr_auc"""


_CONFUSION_COUNTS = """(
SELECT count(*) FILTER (is_fraud = 1 AND fraud_probability > 0.5) AS tp,
    count(*) FILTER (is_fraud = 0 AND fraud_probability > 0.5) AS fp,
    count(*) FILTER (is_fraud = 1 AND fraud_probability <= 0.5) AS fn,
    count(*) FILTER (is_fraud = 0 AND fraud_probability <= 0.5) AS tn
FROM model_outputs)"""
_PRECISION = f"{safe_divide_sql('tp', 'tp + fp')} AS precision"
_RECALL = f"{safe_divide_sql('tp', 'tp + fn')} AS recall"
_F1 = f"{safe_divide_sql('2 * tp', '2 * tp + fp + fn')} AS f1"

BLEND_SCORES = f"""
SELECT output_no, transaction_id, fraud_probability, anomaly_score, hybrid_score, risk_level
FROM {SCORED}"""

_POLICY_LEVEL = _risk_level_sql(
    "score",
    "coalesce(medium_from, 0.3)",
    "coalesce(high_from, 0.5)",
    "coalesce(critical_from, 0.7)",
)

RISK_LEVELS_BY_POLICY = f"""
SELECT policy_name, level AS risk_level, row_count, alert_count
FROM (SELECT *, unnest(['low', 'medium', 'high', 'critical']) AS level FROM risk_policies),
LATERAL (
    SELECT count(*) AS row_count,
        count(*) FILTER (score >= coalesce(alert_threshold, 0.5)) AS alert_count
    FROM (
        SELECT coalesce(forest_weight, 0.7) * fraud_probability
            + coalesce(anomaly_weight, 0.3) * anomaly_score AS score
        FROM {SCORED})
    WHERE {_POLICY_LEVEL} = level)"""

SCORE_STATISTICS = f"""
SELECT count(*) AS total, avg(hybrid_score) AS mean_score, max(hybrid_score) AS max_score,
    count(*) FILTER (risk_level = 'low') AS low_count,
    count(*) FILTER (risk_level = 'medium') AS medium_count,
    count(*) FILTER (risk_level = 'high') AS high_count,
    count(*) FILTER (risk_level = 'critical') AS critical_count
FROM {SCORED}"""

TOP_SCORED = f"""
SELECT row_number() OVER (ORDER BY hybrid_score DESC, output_no)::INT AS rank_no,
    output_no, transaction_id, hybrid_score, risk_level,
    coalesce(array_to_string(contributing_factors[:2], ', '), '') AS factors
FROM {SCORED} QUALIFY rank_no <= 10"""

SCORE_HISTOGRAM = histogram_sql(
    f"""SELECT 'all' AS series, hybrid_score FROM {SCORED} UNION ALL
    SELECT if(is_fraud = 1, 'Fraud', 'Legitimate'), hybrid_score FROM {SCORED}
    WHERE is_fraud IS NOT NULL""",
    "series",
    "hybrid_score",
)

EXPORT_SCORES_JSON = f"""
SELECT output_no, transaction_id, {round_score_sql("fraud_probability")},
    {round_score_sql("anomaly_score")}, {round_score_sql("hybrid_score")},
    risk_level, contributing_factors
FROM {SCORED}"""

APPEND_SCORE_HISTORY = f"""
SELECT DISTINCT ON (batch_id) batch_id, count(*) OVER (PARTITION BY batch_id) AS batch_rows,
    count(*) OVER so_far AS total, avg(hybrid_score) OVER so_far AS mean_score,
    max(hybrid_score) OVER so_far AS max_score
FROM {SCORED} WINDOW so_far AS (ORDER BY batch_id)"""

CONFUSION_MATRIX = f"""
SELECT unnest([0, 0, 1, 1]) AS true_label, unnest([0, 1, 0, 1]) AS predicted_label,
    unnest([tn, fp, fn, tp]) AS row_count
FROM {_CONFUSION_COUNTS}"""

CLASS_REPORT = f"""
WITH classes AS (
    SELECT report_row, {_PRECISION}, {_RECALL}, {_F1}, tp + fn AS support
    FROM (SELECT 'Fraud' AS report_row, tp, fp, fn FROM {_CONFUSION_COUNTS}
          UNION ALL SELECT 'Legitimate', tn, fn, fp FROM {_CONFUSION_COUNTS})
)
FROM classes
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes
UNION ALL SELECT 'weighted avg', {safe_divide_sql("sum(precision * support)", "sum(support)")},
    {safe_divide_sql("sum(recall * support)", "sum(support)")},
    {safe_divide_sql("sum(f1 * support)", "sum(support)")}, sum(support)::BIGINT
FROM classes
UNION ALL SELECT 'accuracy', NULL, NULL, {safe_divide_sql("tp + tn", "tp + fp + fn + tn")}, tp + fp + fn + tn
FROM {_CONFUSION_COUNTS}"""

CLASSIFIER_METRICS = f"""
SELECT tp + fp + fn + tn AS row_count, tp + fn AS frauds,
    {safe_divide_sql("tp + tn", "row_count")} AS accuracy, {_PRECISION}, {_RECALL}, {_F1},
    {_auc_metrics_sql("fraud_probability")}
FROM {_CONFUSION_COUNTS}"""

ROC_CURVE = f"""
SELECT point_no, threshold, fp / nullif(legitimate, 0) AS false_positive_rate,
    tp / nullif(frauds, 0) AS true_positive_rate
FROM {_threshold_metrics_sql("fraud_probability")}
UNION ALL SELECT 0, NULL, 0, 0"""

PR_CURVE = f"""
SELECT point_no, threshold, precision, recall FROM {_threshold_metrics_sql("fraud_probability")}
UNION ALL SELECT 0, NULL, 1, 0"""

BEST_F1_THRESHOLD = f"""
SELECT threshold, f1, precision, recall
FROM (SELECT threshold, f1, precision, recall, 0 AS fallback FROM {_threshold_metrics_sql("hybrid_score")}
      UNION ALL SELECT 0.5, 0, 0, 0, 1)
ORDER BY fallback, f1 DESC, threshold LIMIT 1"""

COMPARE_MODELS = f"""
SELECT 'Random Forest' AS model, {_auc_metrics_sql("fraud_probability")}, {_F1}, {_PRECISION}, {_RECALL}
FROM {_CONFUSION_COUNTS}
UNION ALL SELECT 'Isolation Forest', {_auc_metrics_sql("anomaly_score")}, NULL, NULL, NULL
UNION ALL SELECT 'Hybrid (RF+IF)', {_auc_metrics_sql("hybrid_score")}, f1, NULL, NULL
FROM ({BEST_F1_THRESHOLD})"""

_BLEND_TEMPLATE = "({0} / 100) * fraud_probability + (1 - {0} / 100) * anomaly_score"

BLEND_WEIGHT_SWEEP = " UNION ALL ".join(
    f"SELECT {percent} AS forest_percent, {_auc_metrics_sql(_BLEND_TEMPLATE.format(percent))}"
    for percent in range(0, 101, 10)
)

ALERT_THRESHOLD_SWEEP = f"""
SELECT cut::INT AS threshold_percent, count(output_no) AS alert_count,
    count(*) FILTER (is_fraud = 1) AS frauds_caught, count(*) FILTER (is_fraud = 0) AS false_alerts,
    {safe_divide_sql("frauds_caught", "frauds_caught + false_alerts")} AS precision,
    {safe_divide_sql("frauds_caught", "(SELECT sum(is_fraud) FROM model_outputs)")} AS recall
FROM range(5, 100, 5) cuts(cut) LEFT JOIN {SCORED} ON hybrid_score >= cut / 100
GROUP BY cut"""
