"""Reference DuckDB SQL for the feature queries, written for clarity rather than scale."""

from __future__ import annotations

from collections.abc import Sequence

_WINDOW_SIZES = (3, 5, 10)
_VELOCITY_COLUMNS = [
    f"velocity_{size}_{stat}"
    for size in _WINDOW_SIZES
    for stat in ("mean", "std", "max")
]
_BASE_COLUMNS = (
    """amount_normalized hour_of_day day_of_week is_weekend is_night_transaction
    transaction_frequency amount_deviation amount_log amount_zscore merchant_category_encoded
    transaction_type_encoded channel_encoded""".split()
)
_PATTERN_COLUMNS = """location_count is_new_location amount_is_round amount_above_p95
    amount_ratio_to_category_mean hour_sin hour_cos transactions_same_hour rapid_succession
    high_amount_night risk_score_heuristic""".split()
_FEATURE_COLUMNS = _BASE_COLUMNS + _VELOCITY_COLUMNS + _PATTERN_COLUMNS
_MATRIX_PROJECTION = ", ".join(
    f"coalesce({name}::DOUBLE, 0) AS {name}" for name in _FEATURE_COLUMNS
)

_NON_NAN_AMOUNT = "CASE WHEN NOT isnan(amount) THEN amount END"


def impute_missing_sql(table: str, batch: str = "0") -> str:
    """Build SQL to impute amounts with the ``batch`` median and categoricals with ``unknown``."""
    return f"""
    SELECT * REPLACE (
        coalesce({_NON_NAN_AMOUNT}, median({_NON_NAN_AMOUNT}) OVER (PARTITION BY {batch})) AS amount,
        coalesce(merchant_category, 'unknown') AS merchant_category,
        coalesce(transaction_type, 'unknown') AS transaction_type,
        coalesce(channel, 'unknown') AS channel,
        coalesce(location, 'unknown') AS location)
    FROM {table}"""


def rolling_stats_sql(recent: str) -> str:
    """Build SQL for the nine velocity columns from a list of the customer's last ten amounts."""
    frames = {
        size: f"{recent}[greatest(len({recent}) - {size - 1}, 1):]"
        for size in _WINDOW_SIZES
    }
    return ", ".join(f"""list_avg({frame}) AS velocity_{size}_mean,
        CASE WHEN list_min({frame}) = list_max({frame}) THEN 0
             ELSE list_stddev_samp({frame}) END AS velocity_{size}_std,
        list_max({frame}) AS velocity_{size}_max""" for size, frame in frames.items())


def _code(column: str) -> str:
    codes = f"SELECT {column} AS name, rank() OVER (ORDER BY {column}) - 1 AS code"
    return f"""coalesce((SELECT code FROM ({codes} FROM history GROUP BY {column})
        WHERE name = p.{column}), -1)::INT AS {column}_encoded"""


def _risk_factor_sql(indicator: str, reason: str) -> str:
    return f"CASE WHEN {indicator} = 1 THEN '{reason}' END"


RISK_FACTORS_EXPR = f"""coalesce(nullif(list_filter([
    {_risk_factor_sql("is_night_transaction", "Night-time transaction")},
    {_risk_factor_sql("amount_above_p95", "Unusually high amount")},
    {_risk_factor_sql("is_new_location", "New geographic location")},
    {_risk_factor_sql("amount_is_round", "Round transaction amount")},
    {_risk_factor_sql("rapid_succession", "Rapid transaction succession")},
    {_risk_factor_sql("high_amount_night", "High amount during night hours")},
    CASE WHEN abs(amount_deviation) > 2
         THEN printf('Amount deviation from customer mean (%+.1f sigma)', amount_deviation) END,
    CASE WHEN amount_ratio_to_category_mean > 3
         THEN printf('Amount %.1fx category average', amount_ratio_to_category_mean) END
], lambda reason: reason IS NOT NULL), []), ['No significant risk factors identified'])"""


def _features_sql(
    table: str, order_by: str, batch: str = "0", defaults: Sequence[str] = ()
) -> str:
    """Build SQL for all features of ``table``.

    ``defaults`` are ``value AS column`` overrides for features whose input column is missing.
    """
    replace_clause = f"REPLACE ({', '.join(defaults)})" if defaults else ""
    return f"""(
    WITH history AS ({impute_missing_sql("transactions")}),
    payments AS ({impute_missing_sql(table, batch)}),
    usual AS (SELECT merchant_category, avg(amount) AS mean FROM history GROUP BY ALL),
    grouped AS (
        SELECT *,
            hour(txn_time)::INT AS hour_of_day,
            (isodow(txn_time) - 1)::INT AS day_of_week,
            CASE WHEN count(*) OVER batch = 1 THEN NULL
                 WHEN min(amount) OVER batch = max(amount) OVER batch THEN 0
                 ELSE (amount - avg(amount) OVER batch) / stddev_samp(amount) OVER batch
            END AS amount_zscore,
            CASE WHEN customer_id IS NOT NULL THEN {{
                'frequency': count(*) OVER customer,
                'locations': count(DISTINCT location) OVER customer,
                'same_hour': nullif(count(txn_time) OVER same_hour, 0),
                'recent': list(amount) OVER (customer ORDER BY {order_by} ROWS 9 PRECEDING),
                'deviation': CASE
                    WHEN count(*) OVER customer = 1 THEN amount - amount
                    WHEN min(amount) OVER customer < max(amount) OVER customer
                    THEN (amount - avg(amount) OVER customer) / stddev_samp(amount) OVER customer
                END
            }} END AS own
        FROM payments
        WINDOW batch AS (PARTITION BY {batch}),
            customer AS (PARTITION BY {batch}, customer_id),
            same_hour AS (PARTITION BY {batch}, customer_id, hour(txn_time))
    ),
    derived AS (
        SELECT p.*,
            own.frequency AS transaction_frequency,
            own.locations AS location_count,
            own.same_hour AS transactions_same_hour,
            own.deviation AS amount_deviation,
            {rolling_stats_sql("own.recent")},
            (amount - (SELECT avg(amount) FROM history))
                / (SELECT if(min(amount) = max(amount), 1, stddev_pop(amount)) FROM history)
                AS amount_normalized,
            ln(1 + if(amount < 0, 0, amount)) AS amount_log,
            if(day_of_week >= 5, 1, 0) AS is_weekend,
            if(hour_of_day NOT BETWEEN 6 AND 22, 1, 0) AS is_night_transaction,
            sin(2 * pi() * hour_of_day / 24) AS hour_sin,
            cos(2 * pi() * hour_of_day / 24) AS hour_cos,
            {_code("merchant_category")}, {_code("transaction_type")}, {_code("channel")},
            if(EXISTS (FROM history h WHERE h.customer_id = p.customer_id) AND NOT EXISTS (
                FROM history h WHERE h.customer_id = p.customer_id AND h.location = p.location
            ), 1, 0) AS is_new_location,
            if(amount % 100 = 0, 1, 0) AS amount_is_round,
            if(amount > (SELECT quantile_cont(amount, 0.95::DOUBLE) FROM history), 1, 0)
                AS amount_above_p95,
            CASE WHEN amount IS NULL OR amount <= 0 THEN 0
                 WHEN usual.merchant_category IS NULL THEN 1
                 ELSE amount / nullif(usual.mean, 0) END AS amount_ratio_to_category_mean
        FROM grouped p LEFT JOIN usual ON usual.merchant_category = p.merchant_category
    )
    SELECT *,
        if(transaction_frequency > 10, 1, 0) AS rapid_succession,
        is_night_transaction * amount_above_p95 AS high_amount_night,
        (0.15 * is_night_transaction + 0.25 * amount_above_p95 + 0.10 * amount_is_round
            + 0.20 * is_new_location + 0.15 * rapid_succession + 0.15 * high_amount_night)::DOUBLE
            AS risk_score_heuristic
    FROM (SELECT * {replace_clause} FROM derived))"""


def _zero_defaults(*columns: str) -> list[str]:
    return [f"0 AS {name}" for name in columns]


_ARRIVAL_ORDER = "txn_time NULLS LAST, arrival_no"
_HISTORY_FEATURES = _features_sql("transactions", "txn_time NULLS LAST, transaction_id")
_NEW_FEATURES = _features_sql("new_transactions", _ARRIVAL_ORDER)
_NEW_FEATURES_BY_BATCH = _features_sql(
    "new_transactions", _ARRIVAL_ORDER, batch="batch_id"
)

CLEAN_TRANSACTIONS = impute_missing_sql("transactions")

FIT_AMOUNT_PROFILE = f"""
SELECT count(*) AS row_count,
    (SELECT count(*) - count({_NON_NAN_AMOUNT}) FROM transactions) AS missing_amounts,
    (SELECT median({_NON_NAN_AMOUNT}) FROM transactions) AS median_amount,
    avg(amount) AS mean_amount,
    if(min(amount) = max(amount), 1, stddev_pop(amount)) AS scale,
    quantile_cont(amount, 0.95::DOUBLE) AS p95_amount
FROM ({CLEAN_TRANSACTIONS})"""

FIT_CATEGORY_STATS = f"""
SELECT merchant_category, count(*) AS row_count, avg(amount) AS mean_amount,
    if(count(*) = 1, 1, stddev_samp(amount)) AS std_amount
FROM ({CLEAN_TRANSACTIONS}) GROUP BY ALL"""

FIT_CATEGORY_VOCABULARY = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {column} AS category_value,
        (rank() OVER (ORDER BY {column}) - 1)::INT AS code
    FROM ({CLEAN_TRANSACTIONS}) GROUP BY {column}"""
    for column in ("merchant_category", "transaction_type", "channel")
)

_CUSTOMER_LOCATIONS = """
SELECT customer_id, list_sort(list(DISTINCT coalesce(location, 'unknown'))) AS locations
FROM {} WHERE customer_id IS NOT NULL GROUP BY customer_id"""

FIT_KNOWN_LOCATIONS = f"""
SELECT *, len(locations) AS location_count FROM ({_CUSTOMER_LOCATIONS.format("transactions")})"""

REFIT_KNOWN_LOCATIONS = f"""
SELECT customer_id, coalesce(newer.locations, older.locations) AS locations,
    CASE WHEN newer.locations IS NULL THEN 'kept'
         WHEN older.locations IS NULL THEN 'inserted' ELSE 'replaced' END AS outcome
FROM ({_CUSTOMER_LOCATIONS.format("transactions")}) older
FULL JOIN ({_CUSTOMER_LOCATIONS.format("new_transactions")}) newer USING (customer_id)"""

BASE_FEATURES = (
    f"SELECT transaction_id, {', '.join(_BASE_COLUMNS)} FROM {_HISTORY_FEATURES}"
)

BEHAVIOUR_FEATURES = f"SELECT transaction_id, {', '.join(_VELOCITY_COLUMNS + _PATTERN_COLUMNS)} FROM {_HISTORY_FEATURES}"

VELOCITY_FEATURES = f"SELECT transaction_id, customer_id, {', '.join(_VELOCITY_COLUMNS)} FROM {_HISTORY_FEATURES}"

CUSTOMER_ACTIVITY_FEATURES = f"""
SELECT transaction_id, customer_id, transaction_frequency, rapid_succession, location_count,
    transactions_same_hour, amount_deviation
FROM {_HISTORY_FEATURES}"""

TRAINING_MATRIX = (
    f"SELECT transaction_id, {_MATRIX_PROJECTION}, is_fraud FROM {_HISTORY_FEATURES}"
)

BASE_FEATURES_FITTED = f"SELECT arrival_no, transaction_id, {', '.join(_BASE_COLUMNS)} FROM {_NEW_FEATURES}"

SCORING_MATRIX = f"SELECT arrival_no, {_MATRIX_PROJECTION} FROM {_NEW_FEATURES}"

PER_BATCH_SCORING_MATRIX = (
    f"SELECT arrival_no, {_MATRIX_PROJECTION} FROM {_NEW_FEATURES_BY_BATCH}"
)

PER_BATCH_FEATURES = f"""
SELECT arrival_no, batch_id, amount, amount_zscore, transaction_frequency, amount_deviation,
    location_count, transactions_same_hour
FROM {_NEW_FEATURES_BY_BATCH}"""

_MISSING_CUSTOMER_DEFAULTS = [
    *_zero_defaults(
        "transaction_frequency", "location_count", "is_new_location", *_VELOCITY_COLUMNS
    ),
    "amount_zscore AS amount_deviation",
    "count(hour_of_day) OVER (PARTITION BY hour_of_day) AS transactions_same_hour",
]

FEATURES_WITHOUT_CUSTOMER = f"""
SELECT arrival_no, {_MATRIX_PROJECTION}
FROM {_features_sql("new_transactions", _ARRIVAL_ORDER, defaults=_MISSING_CUSTOMER_DEFAULTS)}"""

_FEATURES_BY_INPUT = {
    "txn_time": """hour_of_day day_of_week is_weekend is_night_transaction hour_sin hour_cos
        transactions_same_hour""".split(),
    "amount": [
        name for name in _FEATURE_COLUMNS if name.startswith(("amount_", "velocity_"))
    ],
    "location": ["location_count", "is_new_location"],
    "merchant_category": ["merchant_category_encoded", "amount_ratio_to_category_mean"],
}


def _absent_column_sql(column: str) -> str:
    order_by = "arrival_no" if column == "txn_time" else _ARRIVAL_ORDER
    features = _features_sql(
        "new_transactions",
        order_by,
        defaults=_zero_defaults(*_FEATURES_BY_INPUT[column]),
    )
    return f"SELECT '{column}' AS absent_column, arrival_no, {_MATRIX_PROJECTION} FROM {features}"


FEATURES_WITH_ABSENT_COLUMNS = " UNION ALL ".join(
    map(_absent_column_sql, _FEATURES_BY_INPUT)
)

AMOUNT_PATTERN_FEATURES = f"""
SELECT arrival_no, amount, amount_is_round, amount_above_p95, amount_ratio_to_category_mean
FROM {_NEW_FEATURES}"""

NEW_LOCATION_FLAGS = (
    f"SELECT arrival_no, customer_id, location, is_new_location FROM {_NEW_FEATURES}"
)

HEURISTIC_RISK = f"""
SELECT arrival_no, transaction_id, is_night_transaction, amount_above_p95, amount_is_round,
    is_new_location, rapid_succession, high_amount_night, risk_score_heuristic
FROM {_NEW_FEATURES}"""

RISK_FACTORS = f"SELECT arrival_no, transaction_id, {RISK_FACTORS_EXPR} AS contributing_factors FROM {_NEW_FEATURES}"

PER_BATCH_RISK_FACTORS = f"""
SELECT arrival_no, transaction_id, {RISK_FACTORS_EXPR} AS contributing_factors FROM {_NEW_FEATURES_BY_BATCH}"""

RISKIEST_NEW_TRANSACTIONS = f"""
SELECT row_number() OVER (ORDER BY risk_score_heuristic DESC, transaction_id, arrival_no)::INT
        AS rank_no,
    arrival_no, transaction_id, customer_id, amount, risk_score_heuristic,
    {RISK_FACTORS_EXPR} AS contributing_factors
FROM {_NEW_FEATURES} QUALIFY rank_no <= 20"""
