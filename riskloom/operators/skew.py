"""Skew-aware joins and grouped transformations."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, lit
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from riskloom.functions.expressions import add_columns
from riskloom.runtime import materialize, get_parallelism
from riskloom.settings import BROADCAST_BYTES, HEAVY_GROUP_ROWS

# Split only the largest groups to bound the size of the skewed-key table. Every other group
# holds less than 1/10,000 of the rows and gets the same result through the non-skewed path.
MAX_SKEWED_KEYS = 10_000

_ROW_OVERHEAD_BYTES = 32


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns of ``left``."""
    aliases = {key: f"_table_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


class GroupTransform(NamedTuple):
    """A grouped transformation with variants for non-skewed (light) and skewed (heavy) groups."""

    for_light: Callable[[DataFrame], DataFrame]
    for_heavy: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SkewedKeys:
    """Keys whose groups are too large for one task, with the salt bucket count for each."""

    keys: tuple[str, ...]
    pieces: DataFrame | None

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> SkewedKeys:
        """Detect skewed keys in one pass over the key columns, using partial aggregation."""
        return cls.among(df.groupBy(*keys).count(), keys)

    @classmethod
    def among(cls, key_counts: DataFrame, keys: Sequence[str]) -> SkewedKeys:
        """Select the skewed keys from a DataFrame with a precomputed ``count`` per key."""
        spark = key_counts.sparkSession
        threshold = HEAVY_GROUP_ROWS.of(spark)
        max_buckets = 4 * get_parallelism(spark)
        skewed_keys = (
            key_counts.where(f"count > {threshold}")
            .orderBy(desc("count"))
            .limit(MAX_SKEWED_KEYS)
            .selectExpr(
                *keys, f"least(ceil(count / {threshold}), {max_buckets}) AS _pieces"
            )
            .toArrow()
        )
        bucket_counts = (
            broadcast(spark.createDataFrame(skewed_keys))
            if skewed_keys.num_rows
            else None
        )
        return cls(tuple(keys), bucket_counts)

    def per_group(self, df: DataFrame, *transforms: GroupTransform) -> DataFrame:
        """Apply the transforms to skewed and non-skewed groups separately and union the results."""
        non_skewed_df = (
            df
            if self.pieces is None
            else null_safe_join(df, self.pieces, self.keys, "anti")
        )
        for transform in transforms:
            non_skewed_df = transform.for_light(non_skewed_df)
        if self.pieces is None:
            return non_skewed_df
        skewed_df = null_safe_join(df, self.pieces, self.keys, "semi")
        for transform in transforms:
            skewed_df = transform.for_heavy(skewed_df)
        return non_skewed_df.unionByName(skewed_df)

    def left_join(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Shuffle-join a lookup table with one row per key, salting the skewed keys.

        The salt comes from the input partition ID, so it also spreads exact duplicates. Unlike a
        random salt, it does not depend on row order, so task retries route rows deterministically.
        """
        if self.pieces is None:
            return null_safe_join(df, lookup_df, self.keys, "left")
        salted_df = add_columns(
            null_safe_join(df, self.pieces, self.keys, "left"),
            {"_salt": "pmod(spark_partition_id(), coalesce(_pieces, 1))"},
        )
        replicated_df = add_columns(
            null_safe_join(lookup_df, self.pieces, self.keys, "left"),
            {"_salt": "explode(sequence(0L, coalesce(_pieces, 1) - 1))"},
        )
        return null_safe_join(
            salted_df.drop("_pieces"),
            replicated_df.drop("_pieces"),
            [*self.keys, "_salt"],
            "left",
        ).drop("_salt")


@dataclass(frozen=True)
class LookupTable:
    """A lookup table with a size estimate used to choose the join strategy."""

    rows: DataFrame
    size_bytes: int

    @classmethod
    def build(cls, df: DataFrame) -> LookupTable:
        """Materialize ``df`` and estimate its size."""
        return cls.measure(materialize(df))

    @classmethod
    def measure(cls, df: DataFrame) -> LookupTable:
        """Estimate the size of an already materialized DataFrame."""
        size_expr = " + ".join(
            _width(field.name, field.dataType) for field in df.schema
        )
        return cls(
            df,
            df.selectExpr(f"sum({_ROW_OVERHEAD_BYTES} + {size_expr})").first()[0] or 0,
        )

    def part(self, condition: str, *columns: str) -> LookupTable:
        """Filter and project the table, keeping the original size estimate as an upper bound."""
        return replace(self, rows=self.rows.where(condition).selectExpr(*columns))

    def attach(
        self, df: DataFrame, keys: Sequence[str], keys_from: DataFrame | None = None
    ) -> DataFrame:
        """Left-join the table to ``df``, by broadcast if it is small or by salted shuffle if not.

        ``keys_from`` has the same keys as ``df`` and is cheaper to scan for skew.
        """
        keys_df = df if keys_from is None else keys_from
        return self.attach_counted(df, keys, keys_df.groupBy(*keys).count())

    def attach_counted(
        self, df: DataFrame, keys: Sequence[str], key_counts: DataFrame
    ) -> DataFrame:
        """Like :meth:`attach`, using each frequent key's ``count`` from ``key_counts``."""
        if self.size_bytes <= BROADCAST_BYTES.of(df.sparkSession):
            return null_safe_join(df, broadcast(self.rows), keys, "left")
        return SkewedKeys.among(key_counts, keys).left_join(df, self.rows)


def _width(column: str, data_type: DataType) -> str:
    """Return a SQL expression that estimates a value's in-row size in bytes."""
    if isinstance(data_type, StringType | BinaryType):
        return f"8L + coalesce(octet_length({column}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            ["16L", *(_width(f"{column}.{f.name}", f.dataType) for f in data_type)]
        )
    if isinstance(data_type, ArrayType):
        merge_expr = f"(bytes, item) -> bytes + {_width('item', data_type.elementType)}"
        return f"24L + coalesce(aggregate({column}, 0L, {merge_expr}), 0)"
    return "8L"


class GroupAggregates:
    """Aggregates with one row per group, computed once and joined back to the input rows.

    Without grouping columns there is a single row, and its values are added as literals.
    """

    def __init__(self, aggregates: DataFrame, by: Sequence[str]) -> None:
        self._by = list(by)
        if self._by:
            self._table = LookupTable.build(aggregates)
        else:
            self._types = dict(aggregates.dtypes)
            self._values = aggregates.first().asDict()

    def largest(self, column: str) -> float | None:
        """Return the maximum of ``column`` across all groups."""
        if self._by:
            return self._table.rows.selectExpr(f"max({column})").first()[0]
        return self._values[column]

    def attach(self, df: DataFrame) -> DataFrame:
        """Add each group's aggregate columns to its rows in ``df``."""
        if self._by:
            return self._table.attach(df, self._by)
        return df.withColumns(
            {
                name: lit(value).cast(self._types[name])
                for name, value in self._values.items()
            }
        )
