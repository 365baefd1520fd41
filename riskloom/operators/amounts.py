"""Payment amount statistics, median imputation and derived features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.functions.expressions import add_columns, double, flag, alias_expressions
from riskloom.functions.numeric import log_amount, nan_to_null
from riskloom.operators.quantiles import MEDIAN, MEDIAN_RANK, order_statistics
from riskloom.operators.scaling import Scaler, require_finite
from riskloom.operators.skew import GroupAggregates

HIGH_AMOUNT_PERCENTILE = 95.0

# Multiples of this value are flagged as round amounts.
ROUND_AMOUNT_STEP = 100


def compute_amount_stats(
    payments: DataFrame, by: Sequence[str] = (), percentile: float | None = None
) -> DataFrame:
    """Compute per-group amount statistics as if missing amounts were imputed with the group median.

    Returns ``row_count``, ``missing_amounts``, ``median_amount``, ``mean_amount``, the population
    and sample standard deviations ``scale`` and ``sample_scale`` (1 when all amounts are equal)
    and, if ``percentile`` is given, its exact interpolated value ``high_amount_cut``. The effect of
    imputation is derived from the counts, so it requires no additional scan.
    """
    amount_expr = nan_to_null("amount")
    missing_count = "(row_count - value_count)"
    moments = {
        "_mean": f"avg({amount_expr})",
        "_variance": f"var_pop({amount_expr})",
        "_constant": f"min({amount_expr}) = max({amount_expr})",
    }
    ranks = {"median": MEDIAN_RANK}
    sum_of_squares = f"value_count * (_variance + pow(_mean - median_amount, 2) * {missing_count} / row_count)"
    stat_exprs = {
        "missing_amounts": missing_count,
        "median_amount": "median_amount",
        "mean_amount": f"_mean + (median_amount - _mean) * {missing_count} / row_count",
        "scale": f"IF(_constant, 1D, sqrt({sum_of_squares} / row_count))",
        "sample_scale": f"""CASE
            WHEN row_count > 1 THEN IF(_constant, 1D, sqrt({sum_of_squares} / (row_count - 1)))
        END""",
    }
    if percentile is not None:
        ranks["cut"], stat_exprs["high_amount_cut"] = _percentile_after_imputation(
            percentile, missing_count
        )
    stats = order_statistics(payments, "amount", ranks, by, moments)
    return add_columns(stats, {"median_amount": MEDIAN}).select(
        *by, "row_count", *alias_expressions(stat_exprs)
    )


def _percentile_after_imputation(
    percentile: float, missing_count: str
) -> tuple[str, str]:
    """Return SQL for the rank to look up among non-missing amounts and the resulting percentile.

    In ascending order, the imputed amounts form a contiguous run starting just after the midpoint
    of the non-missing amounts.
    """
    if not 0 <= percentile <= 100:
        raise ValueError(f"A percentile lies between 0 and 100, not at {percentile}")
    position = f"({double(percentile / 100)} * (row_count - 1))"
    lower = f"floor({position})"
    run_start = "((value_count + 1) DIV 2)"

    def amount_at(index: str, observed_amount: str) -> str:
        is_imputed = (
            f"{index} >= {run_start} AND {index} < {run_start} + {missing_count}"
        )
        return f"IF({is_imputed}, median_amount, {observed_amount})"

    rank = f"IF({lower} < {run_start}, {lower}, greatest({lower} - {missing_count}, {run_start} - 1))"
    lower_value = amount_at(lower, "cut_at")
    upper_value = amount_at(f"{lower} + 1", "cut_next")
    return (
        rank,
        f"{lower_value} + ({upper_value} - {lower_value}) * ({position} - {lower})",
    )


@dataclass(frozen=True)
class AmountProfile:
    """Statistics from :func:`compute_amount_stats` for an entire payment history."""

    row_count: int
    missing_amounts: int
    median_amount: float | None
    mean_amount: float | None
    scale: float | None
    sample_scale: float | None
    high_amount_cut: float | None

    def __post_init__(self) -> None:
        require_finite(self.mean_amount, self.scale)

    @classmethod
    def fit(
        cls, history: DataFrame, percentile: float = HIGH_AMOUNT_PERCENTILE
    ) -> AmountProfile:
        return cls(
            **compute_amount_stats(history, percentile=percentile).first().asDict()
        )

    def fill(self, history: DataFrame) -> DataFrame:
        """Impute and standardize the rows this profile was fitted on, like :func:`fill_amounts`."""
        stats = (self.median_amount, self.mean_amount, self.sample_scale)
        return _impute_and_standardize(history, *map(double, stats))

    def with_features(self, payments: DataFrame) -> DataFrame:
        """Add the standardized and log amounts, and the round-amount and high-amount flags."""
        return add_columns(
            payments,
            {
                "amount_normalized": Scaler(self.mean_amount, self.scale).scaled(
                    "amount"
                ),
                "amount_log": log_amount("amount"),
                "amount_is_round": flag(f"amount % {ROUND_AMOUNT_STEP} = 0"),
                "amount_above_p95": flag(f"amount > {double(self.high_amount_cut)}"),
            },
        )


def fill_amounts(payments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Impute missing amounts with the batch median and add a per-batch ``amount_zscore``.

    ``by`` lists the columns that identify a batch; if empty, all rows form a single batch.
    """
    stat_columns = ("median_amount", "mean_amount", "sample_scale")
    batch_stats = GroupAggregates(
        compute_amount_stats(payments, by).select(*by, *stat_columns), by
    )
    return _impute_and_standardize(batch_stats.attach(payments), *stat_columns).drop(
        *stat_columns
    )


def _impute_and_standardize(
    payments: DataFrame, median: str, mean: str, stddev: str
) -> DataFrame:
    return add_columns(
        payments,
        {"amount": f"coalesce({nan_to_null('amount')}, {median})"},
        {"amount_zscore": f"try_divide(amount - {mean}, {stddev})"},
    )
