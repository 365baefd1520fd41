"""Label encoding and per-category amount statistics fitted on payment history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.expressions import add_columns, alias_expressions, records, text
from riskloom.operators.ordering import number_rows
from riskloom.operators.skew import LookupTable

ENCODED_COLUMNS = ("merchant_category", "transaction_type", "channel")
UNSEEN_CODE = -1


def category_vocabulary(
    history: DataFrame, columns: Sequence[str] = ENCODED_COLUMNS
) -> DataFrame:
    """Assign zero-based codes to each column's distinct values, in Unicode code point order."""
    unpivot_expr = records(
        {"column_name": text(name), "category_value": name} for name in columns
    )
    distinct_values = (
        history.selectExpr(unpivot_expr).where("category_value IS NOT NULL").distinct()
    )
    numbered = number_rows(distinct_values, ["column_name", "category_value"]).rows
    offsets = dict(numbered.groupBy("column_name").min("row_no").collect())
    offset_cases = " ".join(
        f"WHEN {text(name)} THEN {offsets.get(name, 0)}L" for name in columns
    )
    return numbered.selectExpr(
        "column_name",
        "category_value",
        f"int(row_no - CASE column_name {offset_cases} END) AS code",
    )


def with_category_codes(
    payments: DataFrame,
    vocabulary: LookupTable | None,
    fitted_columns: Sequence[str] = ENCODED_COLUMNS,
) -> DataFrame:
    """Add ``<column>_encoded``: -1 for unseen values, 0 for columns absent at fit or transform."""
    encoded = payments
    for name in ENCODED_COLUMNS:
        code_expr = "0"
        if name in fitted_columns:
            code_lookup = vocabulary.part(
                f"column_name = {text(name)}",
                f"category_value AS {name}",
                "code AS _code",
            )
            encoded = code_lookup.attach(encoded, [name], keys_from=payments)
            code_expr = f"IF({name} IS NULL, 0, coalesce(_code, {UNSEEN_CODE}))"
        encoded = add_columns(encoded, {f"{name}_encoded": code_expr}).drop("_code")
    return encoded


def category_amounts(history: DataFrame) -> DataFrame:
    """Compute the count, mean and sample standard deviation of amounts per merchant category."""
    stddev_expr = """CASE
        WHEN count(*) = 1 THEN 1D
        WHEN min(amount) = max(amount) THEN 0D
        ELSE stddev_samp(amount)
    END"""
    agg_exprs = {
        "row_count": "count(*)",
        "mean_amount": "avg(amount)",
        "std_amount": stddev_expr,
    }
    categorized = history.where("merchant_category IS NOT NULL")
    return categorized.groupBy("merchant_category").agg(*alias_expressions(agg_exprs))


def with_category_ratio(payments: DataFrame, category_stats: LookupTable) -> DataFrame:
    """Add the ratio of each positive amount to its category mean, or 1 for unseen categories."""
    means = category_stats.part(
        "true", "merchant_category", "row_count _seen", "mean_amount _mean"
    )
    ratio_expr = """CASE
        WHEN merchant_category IS NULL OR amount IS NULL OR amount <= 0 THEN 0D
        WHEN _seen IS NULL THEN 1D
        ELSE try_divide(amount, _mean)
    END"""
    joined = means.attach(payments, ["merchant_category"])
    return add_columns(joined, {"amount_ratio_to_category_mean": ratio_expr}).drop(
        "_seen", "_mean"
    )
