"""Exact order statistics without sorting or shuffling the table.

Spark's exact ``percentile`` collects every distinct value of a group in one task. This module
instead brackets each target rank using a quantile sketch with a bounded rank error. Further passes
narrow the bracket until few values lie strictly inside it, and only those are sorted. Values equal
to either bound are only counted, so heavily repeated values add no cost.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from riskloom.functions.expressions import (
    add_columns,
    array,
    double,
    alias_expressions,
    records,
)
from riskloom.functions.numeric import nan_to_null
from riskloom.operators.skew import GroupAggregates
from riskloom.runtime import get_parallelism
from riskloom.settings import QUANTILE_VALUES

# The sketch is queried at this many equal steps, with a rank error of at most 0.1 step. A bracket
# spans fewer than five steps, so each pass retains at most 1% of the values.
_SKETCH_STEPS = 500
_SHRINK_FACTOR = 100

# The 0-based rank of a group's lower middle value, and the median expression derived from it.
MEDIAN_RANK = "(value_count - 1) DIV 2"
MEDIAN = "IF(value_count % 2 = 1, median_at, (median_at + median_next) / 2)"


def order_statistics(
    df: DataFrame,
    value_expr: str,
    ranks: Mapping[str, str],
    by: Sequence[str] = (),
    aggregates: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute the exact values at the given ranks for each group, ignoring nulls and NaNs.

    ``ranks`` maps a name to a 0-based rank expression over the group's ``row_count`` and
    ``value_count``. The result contains those two counts, ``<name>_at`` and ``<name>_next`` (the
    values at that rank and the next), and any additional ``aggregates``.
    """
    values_df = add_columns(df, {"_value": nan_to_null(f"double({value_expr})")})
    count_exprs = {"row_count": "count(*)", "value_count": "count(_value)"}

    brackets = [_RankBracket(name, rank) for name, rank in ranks.items()]

    def merge_exprs(
        get_exprs: Callable[[_RankBracket], dict[str, str]],
    ) -> dict[str, str]:
        return {
            name: expr
            for bracket in brackets
            for name, expr in get_exprs(bracket).items()
        }

    def narrow_bounds(
        source_df: DataFrame, sketch_exprs: dict[str, str]
    ) -> GroupAggregates:
        max_sketched = {
            "_sketched": f"greatest(0L, {', '.join(bracket.inside for bracket in brackets)})"
        }
        sketch_df = (
            coalesce_for_sketch(source_df)
            .groupBy(*by)
            .agg(*alias_expressions(count_exprs | sketch_exprs))
        )
        return GroupAggregates(
            sketch_df.select(
                *by,
                *alias_expressions(max_sketched | merge_exprs(_RankBracket.new_edges)),
            ),
            by,
        )

    bounds = narrow_bounds(values_df, merge_exprs(_RankBracket.sketch_everything))
    while (bounds.largest("_sketched") or 0) // _SHRINK_FACTOR > QUANTILE_VALUES.of(
        df.sparkSession
    ):
        bounds = narrow_bounds(
            bounds.attach(values_df), merge_exprs(_RankBracket.sketch_inside)
        )

    agg_exprs = count_exprs | dict(aggregates or {})
    aggregated_df = (
        bounds.attach(values_df)
        .groupBy(*by)
        .agg(*alias_expressions(agg_exprs | merge_exprs(_RankBracket.gather_inside)))
    )
    return aggregated_df.select(
        *by, *agg_exprs, *alias_expressions(merge_exprs(_RankBracket.results))
    )


def approximate_percentiles(
    df: DataFrame, column: str, percentiles: Sequence[int], rank_error: float = 0.001
) -> DataFrame:
    """Estimate percentiles in a single pass, each within ``rank_error`` of its true rank."""
    value_expr = nan_to_null(column)
    fractions = array(double(percentile / 100) for percentile in percentiles)
    summary_df = coalesce_for_sketch(df).selectExpr(
        f"percentile_approx({value_expr}, {fractions}, {int(2 / rank_error)}) AS estimates",
        f"count({value_expr}) AS known",
    )
    return summary_df.selectExpr(
        records(
            {
                "percentile": str(percentile),
                column: f"estimates[{i}]",
                f"{column}_count": "known",
            }
            for i, percentile in enumerate(percentiles)
        )
    )


def coalesce_for_sketch(df: DataFrame) -> DataFrame:
    """Reduce the partition count, without a shuffle, so one task can merge all the sketches."""
    return df.coalesce(2 * get_parallelism(df.sparkSession))


def quantile_sketch(value_expr: str, steps: int = _SKETCH_STEPS) -> str:
    """Build an aggregate for ``steps + 1`` evenly spaced quantiles, each accurate to 0.1 step."""
    grid = ",".join(str(step / steps) for step in range(steps + 1))
    return f"percentile_approx({value_expr}, CAST(split('{grid}', ',') AS ARRAY<DOUBLE>), {10 * steps})"


class _RankBracket:
    """SQL expressions that narrow the bounds around one rank and its successor.

    Each row carries the current bounds. A pass aggregates the rows into those bounds, the count of
    values at or below the lower bound, and a sketch or list of the values strictly between them.
    """

    def __init__(self, name: str, rank: str) -> None:
        self._name = name
        self._from = f"_{name}_from"
        self._to = f"_{name}_to"
        self._low = f"_{name}_low"
        self._high = f"_{name}_high"
        self._before = f"_{name}_before"
        self.inside = f"_{name}_inside"
        self._values = f"_{name}_values"
        self._place = f"(({rank}) - {self._before})"
        self._inner = f"IF(_value > {self._from} AND _value < {self._to}, _value, NULL)"

    def sketch_everything(self) -> dict[str, str]:
        return {
            self._low: "min(_value)",
            self._high: "max(_value)",
            self._before: "0L",
            self.inside: "count(_value)",
            self._values: quantile_sketch("_value"),
        }

    def sketch_inside(self) -> dict[str, str]:
        sketch = {
            self.inside: f"count({self._inner})",
            self._values: quantile_sketch(self._inner),
        }
        return self._position() | sketch

    def gather_inside(self) -> dict[str, str]:
        return self._position() | {
            self._values: f"sort_array(collect_list({self._inner}))"
        }

    def new_edges(self) -> dict[str, str]:
        """Return bounds one sketch step outside the two ranks, or the old ones if out of range."""
        steps_per_value = f"try_divide({_SKETCH_STEPS}D, {self.inside})"
        lower_idx = (
            f"least(floor({self._place} * {steps_per_value}) - 1, {_SKETCH_STEPS})"
        )
        upper_idx = f"least(ceil(({self._place} + 2) * {steps_per_value}) + 1, {_SKETCH_STEPS + 1})"
        return {
            self._from: f"coalesce(get({self._values}, int(greatest({lower_idx}, -1))), {self._low})",
            self._to: f"coalesce(get({self._values}, int(greatest({upper_idx}, 0))), {self._high})",
        }

    def results(self) -> dict[str, str]:
        offsets = {
            f"{self._name}_at": self._place,
            f"{self._name}_next": f"({self._place} + 1)",
        }
        return {name: f"""CASE
                WHEN {offset} < 0 THEN {self._low}
                WHEN {offset} < size({self._values}) THEN {self._values}[int({offset})]
                ELSE {self._high}
            END""" for name, offset in offsets.items()}

    def _position(self) -> dict[str, str]:
        return {
            self._low: f"min({self._from})",
            self._high: f"min({self._to})",
            self._before: f"count_if(_value <= {self._from})",
        }
