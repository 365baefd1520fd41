"""Standard scaling by the population standard deviation, and finite feature matrices for models."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.functions.expressions import array, double, quoted
from riskloom.functions.numeric import finite_or_zero, nan_to_null


@dataclass(frozen=True)
class Scaler:
    """A column's fitted mean and scale. Both are ``None`` if it had no values at fit time."""

    mean: float | None
    scale: float | None

    def __post_init__(self) -> None:
        require_finite(self.mean, self.scale)

    def scaled(self, value_expr: str) -> str:
        return f"try_divide({value_expr} - {double(self.mean)}, {double(self.scale)})"


def require_finite(mean: float | None, scale: float | None) -> None:
    """Reject non-finite statistics, which would turn every scaled value into 0."""
    if not math.isfinite((mean or 0) + (scale or 0)):
        raise ValueError(
            f"Infinite or huge values cannot be scaled: mean {mean}, spread {scale}"
        )


def fit_scalers(df: DataFrame, columns: Sequence[str]) -> dict[str, Scaler]:
    """Fit one scaler per column in a single pass. Constant columns get a scale of 1."""
    stats_row = df.selectExpr(
        *(
            f"struct(avg({expr}), IF(min({expr}) = max({expr}), 1D, stddev_pop({expr})))"
            for expr in map(nan_to_null, columns)
        )
    ).first()
    return {column: Scaler(*stats) for column, stats in zip(columns, stats_row)}


def feature_matrix(
    df: DataFrame, features: Sequence[str], keep_columns: Sequence[str]
) -> DataFrame:
    """Select ``keep_columns`` and one double per feature. Missing or non-finite values become 0."""
    exprs = _finite_feature_exprs(df, features)
    return df.selectExpr(
        *keep_columns, *(f"{expr} AS {name}" for name, expr in zip(features, exprs))
    )


def feature_vectors(
    df: DataFrame, features: Sequence[str], keep_columns: Sequence[str]
) -> DataFrame:
    """Like :func:`feature_matrix`, with the features packed into the array ``features``."""
    return df.selectExpr(
        *keep_columns, f"{array(_finite_feature_exprs(df, features))} AS features"
    )


def _finite_feature_exprs(df: DataFrame, features: Sequence[str]) -> list[str]:
    # Use a shorter expression for integer columns. Spark generates one method for all features,
    # and the JVM does not JIT-compile methods larger than 8,000 bytes.
    dtypes = dict(df.dtypes)

    def build_finite_expr(name: str) -> str:
        if dtypes[name] in ("int", "bigint"):
            return f"double(coalesce({quoted(name)}, 0))"
        return finite_or_zero(quoted(name))

    return [build_finite_expr(name) if name in dtypes else "0D" for name in features]
