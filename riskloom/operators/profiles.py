"""Profiling of labelled data: class balance, fraud by hour and weekday, and histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.expressions import (
    add_columns,
    array,
    alias_expressions,
    records,
    text,
)
from riskloom.functions.numeric import nan_to_null, share
from riskloom.operators.skew import GroupAggregates

DAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
HISTOGRAM_BINS = 50


def class_balance(df: DataFrame) -> DataFrame:
    """Compute class counts and the fraud rate overall, and per ``split`` if that column exists."""
    split_predicates = {"all": "true"}
    if "split" in df.columns:
        split_predicates |= {split: f"split = '{split}'" for split in ("train", "test")}
    counts_expr = records(
        {
            "split": text(split),
            "total": f"count_if({predicate})",
            "frauds": f"count_if({predicate} AND is_fraud = 1)",
            "legitimate": f"count_if({predicate} AND is_fraud = 0)",
        }
        for split, predicate in split_predicates.items()
    )
    return add_columns(
        df.selectExpr(counts_expr), {"fraud_rate": "try_divide(frauds, total)"}
    )


def hourly_class_counts(payments: DataFrame) -> DataFrame:
    """Count fraudulent and legitimate payments for each of the 24 hours of the day."""
    return _count_by_period(payments, "hour_of_day", "hour(txn_time)", 24)


def weekday_fraud_rate(payments: DataFrame) -> DataFrame:
    """Compute the fraud rate for each day of the week, with Monday as day 0."""
    return _count_by_period(
        payments, "day_of_week", "weekday(txn_time)", len(DAY_NAMES)
    ).selectExpr(
        "day_of_week",
        f"{array(map(text, DAY_NAMES))}[day_of_week] AS day_name",
        "frauds + legitimate AS total",
        f"{share('frauds', 'frauds + legitimate')} AS fraud_rate",
    )


def histogram(
    df: DataFrame, value_expr: str, by: Sequence[str] = (), bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute counts and densities in equal-width bins over each group's range, keeping empty bins.

    Each bin includes its lower edge, and the last also includes its upper edge. If all values in
    a group are equal, its range is padded by 0.5 on each side.
    """
    values_df = df.selectExpr(*by, f"{nan_to_null(value_expr)} AS _value").where(
        "_value IS NOT NULL"
    )
    padding = "IF(min(_value) = max(_value), 0.5D, 0D)"
    bounds = {"_low": f"min(_value) - {padding}", "_high": f"max(_value) + {padding}"}
    with_bounds_df = GroupAggregates(
        values_df.groupBy(*by).agg(*alias_expressions(bounds)), by
    ).attach(values_df)

    bin_width = f"((_high - _low) / {bins})"
    bin_index = f"int(least(floor(try_divide(_value - _low, {bin_width})), {bins - 1}))"
    count_exprs = {
        "_counts": "map_from_entries(collect_list(struct(_bin, count)))",
        "_all": "sum(count)",
    }
    counts_df = (
        add_columns(with_bounds_df, {"_bin": bin_index})
        .groupBy(*by, *bounds, "_bin")
        .count()
        .groupBy(*by, *bounds)
        .agg(*alias_expressions(count_exprs))
    )
    row_count = "coalesce(_counts[bin_no], 0L)"
    return counts_df.selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin_no"
    ).selectExpr(
        *by,
        "bin_no",
        f"_low + bin_no * {bin_width} AS bin_low",
        f"IF(bin_no = {bins - 1}, _high, _low + (bin_no + 1) * {bin_width}) AS bin_high",
        f"{row_count} AS row_count",
        f"try_divide({row_count}, _all * {bin_width}) AS density",
    )


def _count_by_period(
    payments: DataFrame, period_column: str, period_expr: str, num_periods: int
) -> DataFrame:
    labels_df = payments.where("txn_time IS NOT NULL").selectExpr(
        f"{period_expr} AS {period_column}", "is_fraud"
    )
    all_periods = payments.sparkSession.range(0, num_periods, 1, 1).selectExpr(
        "int(id)", "NULL"
    )
    count_exprs = {
        "frauds": "count_if(is_fraud = 1)",
        "legitimate": "count_if(is_fraud = 0)",
    }
    return (
        labels_df.union(all_periods)
        .groupBy(period_column)
        .agg(*alias_expressions(count_exprs))
    )
