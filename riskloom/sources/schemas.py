"""Schemas for the tables in a payment data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CARD_COMPONENTS = tuple(f"v{number}" for number in range(1, 29))
REQUIRED_CARD_COLUMNS = ("elapsed_seconds", "amount", "is_fraud", *CARD_COMPONENTS[:10])

# Maps table column names to CSV header names.
PAYMENT_HEADERS = {
    "transaction_id": "transaction_id",
    "customer_id": "customer_id",
    "amount": "amount",
    "txn_time": "timestamp",
    "merchant_category": "merchant_category",
    "transaction_type": "transaction_type",
    "channel": "channel",
    "location": "location",
    "is_fraud": "is_fraud",
}
CARD_HEADERS = {
    "elapsed_seconds": "Time",
    **{name: name.upper() for name in CARD_COMPONENTS},
    "amount": "Amount",
    "is_fraud": "Class",
}

_PAYMENT_SCHEMA = """transaction_id STRING, customer_id STRING, amount DOUBLE, txn_time TIMESTAMP_NTZ,
    merchant_category STRING, transaction_type STRING, channel STRING, location STRING"""
_LINES_SCHEMA = "file_name STRING, line_no BIGINT, line_text STRING"

SCHEMAS = {
    "transactions": f"{_PAYMENT_SCHEMA}, is_fraud INT",
    "new_transactions": f"arrival_no BIGINT, batch_id BIGINT, {_PAYMENT_SCHEMA}",
    "score_requests": "request_id BIGINT, received_at TIMESTAMP_NTZ, payload STRING",
    "upload_lines": _LINES_SCHEMA,
    "feed_lines": _LINES_SCHEMA,
    "card_transactions": f"""row_id BIGINT, elapsed_seconds DOUBLE,
        {", ".join(f"{name} DOUBLE" for name in CARD_COMPONENTS)}, amount DOUBLE, is_fraud INT""",
    "model_outputs": """output_no BIGINT, batch_id BIGINT, transaction_id STRING,
        scored_at TIMESTAMP_NTZ, fraud_probability DOUBLE, raw_anomaly DOUBLE,
        contributing_factors ARRAY<STRING>, is_fraud INT""",
    "alerts": """alert_id STRING, transaction_id STRING, risk_level STRING, hybrid_score DOUBLE,
        contributing_factors ARRAY<STRING>, created_at TIMESTAMP_NTZ, status STRING,
        analyst_notes STRING""",
    "alert_feedback": """feedback_no BIGINT, alert_id STRING, status STRING, notes STRING,
        updated_at TIMESTAMP_NTZ""",
    "risk_policies": """policy_name STRING, medium_from DOUBLE, high_from DOUBLE,
        critical_from DOUBLE, alert_threshold DOUBLE, forest_weight DOUBLE,
        anomaly_weight DOUBLE""",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of a table in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
