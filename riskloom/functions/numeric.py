"""Numeric SQL expressions that handle missing values, division by zero and rounding ties."""

from __future__ import annotations

# 2**27 + 1, which splits a double into high and low parts that multiply exactly (Dekker, 1971).
_VELTKAMP_FACTOR = "134217729D"


def nan_to_null(value: str) -> str:
    """Replace NaN with null, since Spark treats NaN as larger than every number."""
    return f"nanvl({value}, CAST(NULL AS DOUBLE))"


def finite_or_zero(value: str) -> str:
    """Cast the value to a double, replacing null, NaN and infinity with 0."""
    number = f"CAST({value} AS DOUBLE)"
    return f"IF(abs({number}) < double('inf'), {number}, 0D)"


def share(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either is null."""
    return f"coalesce(try_divide(CAST({numerator} AS DOUBLE), {denominator}), 0D)"


def log_amount(amount: str) -> str:
    """Return ``ln(1 + amount)``, treating negative amounts (reversals) as 0 and keeping nulls."""
    return f"log1p(IF({amount} < 0, 0D, {amount}))"


def round_half_even(value: str, places: int) -> str:
    """Round to ``places`` decimal places, applying half-to-even only to exact ties.

    ``bround`` uses the decimal representation, so it treats 3.15 as a tie even though the double
    is slightly smaller. Here, apparent ties are resolved using the rounding error of the scaling
    multiplication, which matches Python's ``round`` and ``format``.
    """
    scale = f"{10**places}D"
    number = f"({value})"
    scaled = f"({number} * {scale})"
    high_part = (
        f"({number} * {_VELTKAMP_FACTOR} - ({number} * {_VELTKAMP_FACTOR} - {number}))"
    )
    error = f"({high_part} * {scale} - {scaled} + ({number} - {high_part}) * {scale})"
    tie_correction = (
        f"IF(abs({scaled} - rint({scaled})) = 0.5D, signum({error}) / 4, 0D)"
    )
    return f"(rint({scaled} + {tie_correction}) / {scale})"
