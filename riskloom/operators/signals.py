"""Row-level features: calendar fields, risk indicators and contributing factors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.functions.expressions import add_columns, flag
from riskloom.functions.risk import contributing_factors, heuristic_score

# Night runs from 23:00 to 05:59, and the weekend starts on day 5 (Monday is 0).
NIGHT_FIRST_HOUR = 23
NIGHT_LAST_HOUR = 5
WEEKEND_FIRST_DAY = 5

# Customers with more payments than this in one batch are flagged for rapid succession.
RAPID_SUCCESSION_ROWS = 10


def with_calendar_features(payments: DataFrame) -> DataFrame:
    """Add the hour, day of week, weekend and night flags, and a cyclical hour encoding."""
    hour_angle = "2 * pi() * hour_of_day / 24"
    is_night = f"hour_of_day >= {NIGHT_FIRST_HOUR} OR hour_of_day <= {NIGHT_LAST_HOUR}"
    return add_columns(
        payments,
        {"hour_of_day": "hour(txn_time)", "day_of_week": "weekday(txn_time)"},
        {
            "is_weekend": flag(f"day_of_week >= {WEEKEND_FIRST_DAY}"),
            "is_night_transaction": flag(is_night),
            "hour_sin": f"sin({hour_angle})",
            "hour_cos": f"cos({hour_angle})",
        },
    )


def with_rapid_succession(payments: DataFrame) -> DataFrame:
    """Flag payments from customers above the per-batch count threshold, ignoring timestamps."""
    rapid_flag = flag(f"transaction_frequency > {RAPID_SUCCESSION_ROWS}")
    return add_columns(payments, {"rapid_succession": rapid_flag})


def with_risk_indicators(payments: DataFrame) -> DataFrame:
    """Add the two derived risk indicators and the heuristic score over all six indicators."""
    return add_columns(
        with_rapid_succession(payments),
        {"high_amount_night": "is_night_transaction * amount_above_p95"},
        {"risk_score_heuristic": heuristic_score()},
    )


def with_contributing_factors(payments: DataFrame) -> DataFrame:
    """Add human-readable risk factors derived from the features, without using a model."""
    return add_columns(payments, {"contributing_factors": contributing_factors()})
