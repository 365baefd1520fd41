"""Clean raw payments and conform them to the feature input schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.expressions import add_columns
from riskloom.operators.amounts import fill_amounts

UNKNOWN = "unknown"
NAME_COLUMNS = ("merchant_category", "transaction_type", "channel", "location")

# Feature input columns and their SQL types.
FEATURE_INPUTS = {
    "customer_id": "STRING",
    "amount": "DOUBLE",
    "txn_time": "TIMESTAMP_NTZ",
    **dict.fromkeys(NAME_COLUMNS, "STRING"),
}


def absent_flag_name(column: str) -> str:
    """Return the name of the flag for rows whose source lacks ``column`` in mixed-schema input."""
    return f"{column}_absent"


def fill_missing_names(payments: DataFrame) -> DataFrame:
    """Fill a null category, type, channel or location with ``unknown``; keep other values as is.

    The value stays null in rows where the column's absent flag is set (:func:`absent_flag_name`).
    """
    input_columns = set(payments.columns)

    def build_fill_expr(name: str) -> str:
        expr = f"coalesce(CAST({name} AS STRING), '{UNKNOWN}')"
        return (
            f"IF({absent_flag_name(name)}, NULL, {expr})"
            if absent_flag_name(name) in input_columns
            else expr
        )

    return add_columns(
        payments,
        {name: build_fill_expr(name) for name in NAME_COLUMNS if name in input_columns},
    )


def clean_payments(payments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fill null categorical values and impute missing amounts with the exact batch median."""
    if "amount" in payments.columns:
        payments = fill_amounts(payments, by).select(*payments.columns)
    return fill_missing_names(payments)


def conform_inputs(payments: DataFrame) -> DataFrame:
    """Fill null categorical values, cast the feature inputs, and add absent inputs as nulls.

    After this step, a categorical value is null only if the source lacks the column. The feature
    operators use their neutral default in that case.
    """
    input_columns = set(payments.columns)
    return add_columns(
        fill_missing_names(payments),
        {
            name: f"try_cast({name if name in input_columns else 'NULL'} AS {data_type})"
            for name, data_type in FEATURE_INPUTS.items()
        },
    )
