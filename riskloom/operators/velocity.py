"""Rolling statistics over each customer's most recent amounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from riskloom.functions.expressions import add_columns
from riskloom.operators.activity import customer_keys
from riskloom.operators.ordering import number_rows
from riskloom.operators.skew import GroupTransform, SkewedKeys
from riskloom.settings import HEAVY_GROUP_ROWS

WINDOW_SIZES = (3, 5, 10)
_STATISTICS = ("mean", "std", "max")


def velocity_columns(frame_sizes: Sequence[int] = WINDOW_SIZES) -> list[str]:
    """Return the rolling feature names in the order the model expects."""
    if any(size < 1 for size in frame_sizes):
        raise ValueError(f"Frame sizes must be positive, not {list(frame_sizes)}")
    return [f"velocity_{size}_{stat}" for size in frame_sizes for stat in _STATISTICS]


def with_velocity(
    payments: DataFrame,
    order: Sequence[str],
    frame_sizes: Sequence[int] = WINDOW_SIZES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the mean, sample standard deviation and maximum amount over each window frame.

    A frame of size ``w`` covers the current row and up to ``w - 1`` preceding rows for the same
    customer, sorted by the ``order`` columns with nulls last. Rows without a customer get nulls.
    """
    keys = customer_keys(by)
    transform = build_velocity_transform(keys, order, frame_sizes)
    return SkewedKeys.find(payments, keys).per_group(payments, transform)


def build_velocity_transform(
    keys: Sequence[str], order: Sequence[str], frame_sizes: Sequence[int] = WINDOW_SIZES
) -> GroupTransform:
    """Return :func:`with_velocity` as a transform that can share a shuffle with others."""
    return GroupTransform(
        for_light=lambda df: _with_rolling_stats(df, keys, order, frame_sizes),
        for_heavy=lambda df: _with_blockwise_rolling_stats(
            df, keys, order, frame_sizes
        ),
    )


def with_single_payment_velocity(
    payments: DataFrame, frame_sizes: Sequence[int] = WINDOW_SIZES
) -> DataFrame:
    """Add the velocity features, treating each payment as its own batch."""
    return _add_velocity_columns(
        payments, frame_sizes, ["amount", "amount - amount", "amount"]
    )


def _with_rolling_stats(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], frame_sizes: Sequence[int]
) -> DataFrame:
    order_by = ", ".join(f"{column} NULLS LAST" for column in order)
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by} ROWS {{earlier}} PRECEDING)"
    stat_templates = [
        f"avg(amount) {window}",
        f"IF(count(amount) {window} = 1, 0D, stddev_samp(amount) {window})",
        f"max(amount) {window}",
    ]
    return _add_velocity_columns(df, frame_sizes, stat_templates)


def _add_velocity_columns(
    df: DataFrame, frame_sizes: Sequence[int], stat_templates: Sequence[str]
) -> DataFrame:
    exprs = (
        f"IF(customer_id IS NULL, NULL, {template.format(earlier=size - 1)})"
        for size in frame_sizes
        for template in stat_templates
    )
    return add_columns(df, dict(zip(velocity_columns(frame_sizes), exprs)))


def _with_blockwise_rolling_stats(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], frame_sizes: Sequence[int]
) -> DataFrame:
    """Compute rolling statistics in fixed-size blocks, each overlapping the previous block.

    Rows without a customer get only null features, so they bypass the sort.
    """
    overlap = max(frame_sizes) - 1
    block_size = max(HEAVY_GROUP_ROWS.of(df.sparkSession), overlap)
    order_by = [*keys, *map(asc_nulls_last, order)]
    customer_df = df.where("customer_id IS NOT NULL")
    null_customer_df = df.where("customer_id IS NULL")
    numbered_df = number_rows(customer_df, order_by, "_position", first=0).rows
    primary_block = f"_position DIV {block_size}"
    last_block = f"(_position + {overlap}) DIV {block_size}"
    blocks_df = add_columns(
        numbered_df, {"_block": f"explode(sequence({primary_block}, {last_block}))"}
    )
    stats_df = _with_rolling_stats(
        blocks_df, [*keys, "_block"], ["_position"], frame_sizes
    )
    deduplicated_df = stats_df.where(f"_block = {primary_block}").drop(
        "_block", "_position"
    )
    return deduplicated_df.unionByName(null_customer_df, allowMissingColumns=True)
