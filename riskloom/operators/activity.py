"""Per-payment features derived from customer-level aggregates within a batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from riskloom.functions.expressions import add_columns, alias_expressions
from riskloom.operators.skew import (
    GroupAggregates,
    GroupTransform,
    SkewedKeys,
    null_safe_join,
)

_AGGREGATES = {
    "_rows": "count(*)",
    "_mean": "avg(amount)",
    "_deviation": "stddev_samp(amount)",
    "_lowest": "min(amount)",
    "_highest": "max(amount)",
}

_FEATURES = {
    "transaction_frequency": "_rows",
    "location_count": "_locations",
    "transactions_same_hour": "IF(hour_of_day IS NULL, NULL, _same_hour)",
    "amount_deviation": """CASE
        WHEN _rows = 1 THEN amount - _mean
        WHEN _lowest < _highest THEN try_divide(amount - _mean, _deviation)
    END""",
}


def customer_keys(by: Sequence[str] = ()) -> list[str]:
    """Return the grouping keys that identify a customer within a batch."""
    return [*by, "customer_id"]


def with_customer_activity(payments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add per-customer payment, distinct location and same-hour counts, and amount deviation.

    Requires an ``hour_of_day`` column. Rows with a null ``customer_id`` get null features.
    """
    keys = customer_keys(by)
    return SkewedKeys.find(payments, keys).per_group(payments, activity_step(keys))


def activity_step(keys: Sequence[str]) -> GroupTransform:
    """Return :func:`with_customer_activity` as a transform that can share a shuffle with others."""
    return GroupTransform(
        for_light=lambda df: _derive_features(_with_window_stats(df, keys)),
        for_heavy=lambda df: _derive_features(_with_grouped_stats(df, keys)),
    )


def with_batch_activity(payments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add batch-level activity features as a fallback for sources without customer IDs."""
    keys = [*by, "hour_of_day"]
    hourly_counts = payments.groupBy(*keys).agg(
        *alias_expressions({"transactions_same_hour": "count(hour_of_day)"})
    )
    defaults = {
        "transaction_frequency": "0L",
        "location_count": "0L",
        "amount_deviation": "amount_zscore",
    }
    return add_columns(GroupAggregates(hourly_counts, keys).attach(payments), defaults)


def with_single_payment_activity(
    payments: DataFrame, customer_absent: str
) -> DataFrame:
    """Add activity features without a shuffle, treating each payment as its own batch.

    ``customer_absent`` is a SQL predicate that is true for rows whose source has no customer field.
    """
    stat_exprs = {
        "_rows": "1L",
        "_same_hour": "1L",
        "_locations": "IF(location IS NULL, 0L, 1L)",
        "_deviation": "CAST(NULL AS DOUBLE)",
        **dict.fromkeys(("_mean", "_lowest", "_highest"), "amount"),
    }
    same_hour_expr = (
        f"IF({customer_absent} AND hour_of_day IS NOT NULL, 1L, transactions_same_hour)"
    )
    return add_columns(
        _derive_features(add_columns(payments, stat_exprs)),
        {"transactions_same_hour": same_hour_expr},
    )


def _with_window_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    partition_by = f"PARTITION BY {', '.join(keys)}"
    # The maximum dense rank counts distinct locations without building a set for every row.
    location_rank = f"IF(location IS NULL, 0, dense_rank() OVER ({partition_by} ORDER BY location DESC))"
    return add_columns(
        df,
        {"_locations": location_rank},
        {
            **{
                name: f"{expr} OVER ({partition_by})"
                for name, expr in _AGGREGATES.items()
            },
            "_locations": f"bigint(max(_locations) OVER ({partition_by}))",
            "_same_hour": f"count(*) OVER ({partition_by}, hour_of_day)",
        },
    )


def _with_grouped_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Safe to broadcast: skewed keys are bounded in number and each has at most 25 hour values.
    agg_exprs = {**_AGGREGATES, "_locations": "count(DISTINCT location)"}
    customer_stats = df.groupBy(*keys).agg(*alias_expressions(agg_exprs))
    hour_keys = [*keys, "hour_of_day"]
    hourly_counts = df.groupBy(*hour_keys).agg(
        *alias_expressions({"_same_hour": "count(*)"})
    )
    joined = null_safe_join(df, broadcast(customer_stats), keys, "left")
    return null_safe_join(joined, broadcast(hourly_counts), hour_keys, "left")


def _derive_features(df: DataFrame) -> DataFrame:
    features = {
        name: f"IF(customer_id IS NULL, NULL, {expr})"
        for name, expr in _FEATURES.items()
    }
    return add_columns(df, features).drop(*_AGGREGATES, "_locations", "_same_hour")
