"""Joins that handle skewed keys.

The smaller side is computed once and measured. It is broadcast only if it fits within a size
limit; otherwise a shuffle join is used, with the skewed keys salted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, isnotnull

from riskloom.operators.skew import LookupTable


def with_group_aggregates(
    df: DataFrame,
    key: str,
    *agg_exprs: str,
    having: str = "count > 1",
    how: str = "inner",
) -> DataFrame:
    """Join each group's ``count`` and the SQL aggregates ``agg_exprs`` back onto its rows.

    Rows in groups that fail ``having`` are dropped, or get nulls if ``how`` is ``"left"``. Partial
    aggregation avoids collecting a whole group in one task. ``df`` is read twice.
    """
    aggregates = df.groupBy(key).agg(count("*").alias("count"), *map(expr, agg_exprs))
    lookup = LookupTable.build(aggregates.where(having))
    joined = lookup.attach_counted(df, [key], lookup.rows)
    return joined if how == "left" else joined.where("count IS NOT NULL")


def filter_by_row_keys(
    df: DataFrame, row_keys: DataFrame, keep: bool = True
) -> DataFrame:
    """Keep the rows whose ``row_key`` is in ``row_keys``, or exclude them if ``keep`` is false."""
    lookup = LookupTable.build(
        row_keys.selectExpr("row_key", "true AS listed").distinct()
    )
    return (
        lookup.attach(df, ["row_key"]).where(isnotnull("listed") == keep).drop("listed")
    )
