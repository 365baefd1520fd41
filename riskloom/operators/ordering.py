"""Global row numbers and running totals, without moving the table to a single partition.

The table is range-partitioned, sorted within partitions and materialised, which fixes the
partition boundaries. Each partition then only needs the totals of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from riskloom.functions.expressions import add_columns, array, alias_expressions
from riskloom.operators.quantiles import coalesce_for_sketch, quantile_sketch
from riskloom.runtime import materialize, get_parallelism

SortKeys = Sequence[Column | str]

# The low 33 bits of monotonically_increasing_id() hold the row index within the partition.
_PARTITION_ROW_INDEX = f"(monotonically_increasing_id() & {2**33 - 1}L)"

# Templates that merge a partition's running aggregate with the total of preceding partitions.
_PREFIX_MERGE_EXPRS = {
    "sum": "{own} + coalesce({carried}, 0)",
    "max": "greatest({own}, {carried})",
}


class NumberedRows(NamedTuple):
    """A DataFrame with row numbers, and its total row count."""

    rows: DataFrame
    total: int


def number_rows(
    rows: DataFrame,
    order: SortKeys,
    output_column: str = "row_no",
    first: int = 1,
    progress: str | None = None,
) -> NumberedRows:
    """Assign consecutive row numbers in the given order. Tied rows get distinct numbers.

    Range partitioning evaluates the input twice because it samples the sort keys. To avoid this,
    pass ``progress``, an expression for a row's relative position in the order, from 0 to 1. It
    may be approximate but must be non-decreasing in the sort order.
    """
    sorted_df = _range_partition_and_sort(rows, order, progress)
    sizes = dict(sorted_df.groupBy("_slice").count().collect())
    preceding_sizes = (
        sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))
    )
    offsets = array(
        f"{offset}L" for offset in accumulate(preceding_sizes, initial=first)
    )
    numbered_df = add_columns(sorted_df, {output_column: f"{offsets}[_slice] + _place"})
    return NumberedRows(numbered_df.drop("_slice", "_place"), sum(sizes.values()))


def with_running_totals(
    rows: DataFrame,
    order: SortKeys,
    totals: Mapping[str, tuple[str, str]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates over the current and all preceding rows of each group.

    ``totals`` maps each new column to ``("sum" or "max", expression)``.
    """
    keyed_df = add_columns(rows, {"_group": f"struct({', '.join(by) or 'true'})"})
    sorted_df = _range_partition_and_sort(keyed_df, [*by, *order])

    # At most one row per partition, since only its first group can start in an earlier partition.
    prefix_window = "PARTITION BY _group ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    prefix_totals = (
        sorted_df.groupBy("_group", "_slice")
        .agg(
            *alias_expressions(
                {name: f"{agg}({expr})" for name, (agg, expr) in totals.items()}
            )
        )
        .selectExpr(
            "_group",
            "_slice",
            f"count(*) OVER ({prefix_window}) AS _earlier_slices",
            *(
                f"{agg}({name}) OVER ({prefix_window}) AS {name}"
                for name, (agg, _) in totals.items()
            ),
        )
        .where("_earlier_slices > 0")
    )

    running_window = (
        "PARTITION BY _slice, _group ORDER BY _place ROWS UNBOUNDED PRECEDING"
    )
    running_exprs = {
        name: _PREFIX_MERGE_EXPRS[agg].format(
            own=f"{agg}({expr}) OVER ({running_window})", carried=name
        )
        for name, (agg, expr) in totals.items()
    }
    # Hash partitioning for the window would cause skew. Partitioning by id gives one range per task.
    partitioned_df = sorted_df.repartitionById(
        max(sorted_df.rdd.getNumPartitions(), 1), "_slice"
    )
    joined_df = partitioned_df.join(
        broadcast(prefix_totals), ["_group", "_slice"], "left"
    )
    return add_columns(joined_df, running_exprs).drop(
        "_group", "_slice", "_place", "_earlier_slices"
    )


def top_n_rows(rows: DataFrame, order: SortKeys, n: int) -> DataFrame:
    """Return the first ``n`` rows in the given order, with a 1-based ``rank_no``."""
    top_df = rows.orderBy(*order).limit(n).coalesce(1).sortWithinPartitions(*order)
    return top_df.selectExpr(f"int({_PARTITION_ROW_INDEX} + 1) AS rank_no", "*")


def build_range_predicates(
    rows: DataFrame, key_expr: str, num_ranges: int
) -> list[str]:
    """Build predicates that split the rows into up to ``num_ranges`` similarly sized ranges.

    ``key_expr`` is a non-null integer expression. Ranges are ascending; equal keys share a range.
    """
    quantiles = (
        coalesce_for_sketch(rows)
        .selectExpr(quantile_sketch(key_expr, num_ranges))
        .first()[0]
        or []
    )
    boundaries = sorted(set(quantiles[1:-1]))
    lower_bounds = ["true", *(f"{key_expr} > {boundary}L" for boundary in boundaries)]
    upper_bounds = [*(f"{key_expr} <= {boundary}L" for boundary in boundaries), "true"]
    return [f"{lower} AND {upper}" for lower, upper in zip(lower_bounds, upper_bounds)]


def _range_partition_and_sort(
    rows: DataFrame, order: SortKeys, progress: str | None = None
) -> DataFrame:
    if progress is None:
        # Use the input partition id as the last range key, so large runs of ties can be split.
        tagged_df = add_columns(rows, {"_origin": "spark_partition_id()"})
        partitioned_df = tagged_df.repartitionByRange(*order, "_origin").drop("_origin")
    else:
        num_partitions = get_parallelism(rows.sparkSession)
        partition_id = F.expr(
            f"least(int({progress} * {num_partitions}), {num_partitions - 1})"
        )
        partitioned_df = rows.repartitionById(num_partitions, partition_id)
    position_exprs = {"_slice": "spark_partition_id()", "_place": _PARTITION_ROW_INDEX}
    return materialize(
        add_columns(partitioned_df.sortWithinPartitions(*order), position_exprs)
    )
