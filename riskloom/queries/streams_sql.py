"""DuckDB reference SQL that computes the streaming jobs' final results as batch queries."""

from riskloom.queries.alerts_sql import APPLY_ALERT_FEEDBACK, raise_alerts_sql
from riskloom.queries.features_sql import (
    CLEAN_TRANSACTIONS,
    RISK_FACTORS_EXPR,
    rolling_stats_sql,
)
from riskloom.queries.files_sql import REQUESTS_WITH_BODY
from riskloom.queries.scores_sql import SCORE_STATISTICS

STREAM_REQUEST_FACTORS = f"""
WITH history AS ({CLEAN_TRANSACTIONS}),
signs AS (
    SELECT request_id, transaction_id,
        if(hour(txn_time) NOT BETWEEN 6 AND 22, 1, 0) AS is_night_transaction,
        if(amount > (SELECT quantile_cont(amount, 0.95::DOUBLE) FROM history), 1, 0)
            AS amount_above_p95,
        if(json_exists(body, '$.location')
            AND EXISTS (FROM history h WHERE h.customer_id = r.customer_id)
            AND NOT EXISTS (
                FROM history h
                WHERE h.customer_id = r.customer_id AND h.location = coalesce(r.location, 'unknown')
            ), 1, 0) AS is_new_location,
        if(amount % 100 = 0, 1, 0) AS amount_is_round,
        if(amount > 0 AND json_exists(body, '$.merchant_category'), amount / (
            SELECT nullif(avg(h.amount), 0) FROM history h
            WHERE h.merchant_category = coalesce(r.merchant_category, 'unknown')
        ), 0) AS amount_ratio_to_category_mean
    FROM ({REQUESTS_WITH_BODY}) r WHERE is_valid
)
SELECT request_id, transaction_id, {RISK_FACTORS_EXPR} AS contributing_factors
FROM (SELECT *, is_night_transaction * amount_above_p95 AS high_amount_night,
          0 AS rapid_succession, 0::DOUBLE AS amount_deviation
      FROM signs)"""

STREAM_VELOCITY = f"""
SELECT arrival_no, customer_id, {rolling_stats_sql("recent")},
    coalesce(customer_id IS NOT NULL AND txn_time < latest_before, false) AS is_late
FROM (
    SELECT *,
        if(customer_id IS NULL, NULL, list(if(isnan(amount), NULL, amount)) OVER (
            PARTITION BY customer_id ORDER BY batch_id, txn_time NULLS LAST, arrival_no
            ROWS 9 PRECEDING)) AS recent,
        max(txn_time) OVER (
            PARTITION BY customer_id ORDER BY batch_id
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
    FROM new_transactions)"""

STREAM_SCORE_STATISTICS = SCORE_STATISTICS

STREAM_RAISE_ALERTS = raise_alerts_sql("0")

STREAM_ALERT_FEEDBACK = f"""
SELECT alert_id, status, analyst_notes,
    (SELECT max(feedback_no) FROM alert_feedback f WHERE f.alert_id = a.alert_id)
        AS last_feedback_no
FROM ({APPLY_ALERT_FEEDBACK}) a"""
