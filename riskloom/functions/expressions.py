"""Helpers for building Spark SQL expressions."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alias_expressions(expressions: Mapping[str, str]) -> list[Column]:
    """Return an aliased column for each SQL expression, for use in ``select`` or ``agg``."""
    return [F.expr(f"{expr} AS {quoted(name)}") for name, expr in expressions.items()]


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return f"`{name.replace('`', '``')}`"


def add_columns(df: DataFrame, *steps: Mapping[str, str]) -> DataFrame:
    """Add or replace columns. Later mappings can reference columns defined by earlier ones."""
    for expressions in steps:
        if expressions:
            df = df.withColumns(
                {name: F.expr(expr) for name, expr in expressions.items()}
            )
    return df


def double(value: float | None) -> str:
    """Build a full-precision DOUBLE literal; Spark SQL parses a bare ``0.7`` as DECIMAL."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def text(value: str) -> str:
    """Build an escaped STRING literal, safe from Spark's ``${...}`` variable substitution."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def array(items: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(items)})"


def records(rows: Iterable[Mapping[str, str]]) -> str:
    """Build an ``inline`` expression that explodes each input row into one row per mapping."""
    structs = (
        f"named_struct({', '.join(f'{text(name)}, {value}' for name, value in row.items())})"
        for row in rows
    )
    return f"inline({array(structs)})"


def flag(condition: str) -> str:
    """Build an indicator expression: 1 if the condition is true, 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"
