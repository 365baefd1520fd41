"""Exact splits, folds, samples and class weights that do not depend on physical row order."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, expr

from riskloom.errors import require_columns
from riskloom.functions.expressions import add_columns, double, quoted, text
from riskloom.functions.randomness import (
    DEFAULT_SEED,
    seeded_choice,
    seeded_hash,
    seeded_uniform,
)
from riskloom.operators.ordering import number_rows, top_n_rows
from riskloom.operators.skew import SkewedKeys, null_safe_join

TEST_FRACTION = 0.2
NUM_FOLDS = 5

# A large prime stride visits each row of a key exactly once, in pseudo-random order.
_STRIDE = 2_654_435_761

ClassCounts = Mapping[int, int]


def class_counts(rows: DataFrame) -> ClassCounts:
    """Count the rows of each class present. Raise ``ValueError`` unless every label is 0 or 1."""
    require_columns(rows.columns, ["is_fraud"], "The labelled input")
    legitimate, frauds, total = rows.selectExpr(
        "count_if(is_fraud = 0)", "count_if(is_fraud = 1)", "count(*)"
    ).first()
    if legitimate + frauds != total:
        raise ValueError(
            f"{total - legitimate - frauds} rows have a label other than 0 or 1"
        )
    return {label: count for label, count in enumerate((legitimate, frauds)) if count}


def with_class_weights(rows: DataFrame, counts: ClassCounts | None = None) -> DataFrame:
    """Add a ``weight`` column with a mean of 1 that gives every class the same total weight."""
    counts = class_counts(rows) if counts is None else counts
    total = sum(counts.values())
    weights = {
        label: double(total / (len(counts) * count)) for label, count in counts.items()
    }
    return add_columns(rows, {"weight": _class_value_expr(weights, double(None))})


def temporal_split(
    rows: DataFrame, time_column: str, key: str, test_share: float = TEST_FRACTION
) -> DataFrame:
    """Add ``row_no`` in time order (nulls last) and a ``split`` that holds out the latest rows.

    The cutoff is a row count, so equal timestamps and even duplicate rows can span both splits.
    """
    numbered_df, train_size = _number_rows_by_time(rows, time_column, key, test_share)
    return add_columns(
        numbered_df, {"split": f"IF(row_no <= {train_size}L, 'train', 'test')"}
    )


def split_at_time(
    rows: DataFrame,
    time_column: str,
    unique_key: str,
    test_share: float = TEST_FRACTION,
) -> DataFrame:
    """Add the same ``split`` as :func:`temporal_split` to rows that have a unique key.

    Only the time and key columns are sorted to find the last training row. The full table is then
    compared with that cutoff, so it is neither shuffled nor materialised.
    """
    require_columns(rows.columns, [time_column, unique_key], "A split by time")
    keys_df = rows.select(time_column, unique_key)
    numbered_df, train_size = _number_rows_by_time(
        keys_df, time_column, unique_key, test_share
    )
    if train_size == 0:
        return add_columns(rows, {"split": "'test'"})
    cutoff_df = numbered_df.where(f"row_no = {train_size}L")
    cutoff_time, cutoff_key = (
        f"CAST({'NULL' if value is None else text(value)} AS {dtype})"
        for value, (_, dtype) in zip(
            cutoff_df.selectExpr(
                f"string({time_column})", f"string({unique_key})"
            ).collect()[0],
            keys_df.dtypes,
        )
    )
    is_train = f"""CASE
        WHEN {time_column} <=> {cutoff_time} THEN {unique_key} <= {cutoff_key}
        ELSE {cutoff_time} IS NULL OR {time_column} < {cutoff_time}
    END"""
    return add_columns(rows, {"split": f"IF({is_train}, 'train', 'test')"})


@dataclass(frozen=True)
class ShuffledClasses:
    """Labelled rows with a unique 0-based ``row_no``, ordered by class, then by a seeded hash."""

    rows: DataFrame
    counts: ClassCounts

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: Sequence[str],
        seed: int = DEFAULT_SEED,
        tiebreak: Sequence[str] = (),
        keys_from: DataFrame | None = None,
    ) -> ShuffledClasses:
        """Shuffle by a hash of ``key``; ``tiebreak`` orders distinct rows that share a key.

        ``keys_from`` has the same keys and labels as ``rows`` and is cheaper to read. If it has
        no skewed keys, the hash is uniformly distributed and ``rows`` is evaluated only once.
        """
        require_columns(rows.columns, ["is_fraud"], "The labelled input")
        # Pack class and hash into one bigint, since Spark sorts much faster on its first key alone.
        key_hash = f"shiftrightunsigned({seeded_hash(seed, 'shuffle', *key)}, 2)"
        order = [expr(f"shiftleft(bigint(is_fraud), 62) | {key_hash}"), *key, *tiebreak]
        if keys_from is None or SkewedKeys.find(keys_from, key).pieces is not None:
            numbered_df = number_rows(rows, order, first=0).rows
            return cls(numbered_df, class_counts(numbered_df))
        counts = class_counts(keys_from)
        boundary = double(counts.get(0, 0) / max(sum(counts.values()), 1))
        scaled_hash = f"({key_hash} / {double(2**62)})"
        progress = f"IF(is_fraud = 0, {scaled_hash} * {boundary}, {boundary} + {scaled_hash} * (1 - {boundary}))"
        return cls(number_rows(rows, order, first=0, progress=progress).rows, counts)

    def with_split(self, test_share: float = TEST_FRACTION) -> DataFrame:
        """Add a stratified ``split`` whose test set is ``test_share`` of the rows, rounded up.

        Class quotas use the largest remainder method. Test rows are sampled systematically from
        the shuffled order, so large runs of duplicates are also split proportionally.
        """
        total = sum(self.counts.values())
        test_size = math.ceil(total * _to_exact_fraction(test_share))
        exact_quotas = {
            label: Fraction(test_size * count, total)
            for label, count in self.counts.items()
        }
        quotas = {label: math.floor(quota) for label, quota in exact_quotas.items()}
        by_remainder = sorted(
            exact_quotas, key=lambda label: quotas[label] - exact_quotas[label]
        )
        for label in by_remainder[: test_size - sum(quotas.values())]:
            quotas[label] += 1

        offsets = accumulate(self.counts.values(), initial=0)
        is_test = {
            label: _systematic_sample_predicate(
                f"(row_no - {offset}L)", quotas[label], count
            )
            for (label, count), offset in zip(self.counts.items(), offsets)
        }
        split_expr = f"IF({_class_value_expr(is_test, 'false')}, 'test', 'train')"
        return add_columns(self.rows, {"split": split_expr})

    def with_folds(self, num_folds: int = NUM_FOLDS) -> DataFrame:
        """Assign folds round-robin, so their sizes differ by at most 1, overall and per class."""
        if num_folds < 2:
            raise ValueError(f"At least 2 folds are needed, not {num_folds}")
        return add_columns(self.rows, {"fold": f"int(row_no % {num_folds})"})


def seeded_sample(
    rows: DataFrame, size: int, key: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or all if there are fewer."""
    if size < 1:
        raise ValueError(f"A sample has at least 1 row, not {size}")
    return sample_by_key(rows, size, rows.count(), key, seed).drop("rank_no")


def sample_by_key(
    rows: DataFrame, size: int, total: int, key: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample like :func:`sample_rows`, allowing a non-unique ``key``. Only the keys are shuffled.

    Each row gets an exponential arrival time and the earliest are selected. The times for a key's
    rows are generated in ascending order from their spacings (Rényi, 1953), so at most ``size``
    are needed per key, and keys whose first time exceeds the threshold are pruned up front.
    """

    def build_spacing_expr(draw_index: str) -> str:
        return f"(-ln(1 - {seeded_uniform(seed, 'sample', *key, draw_index)}) / (count - {draw_index}))"

    partition_by = f"PARTITION BY {', '.join(key)}"
    candidate_keys = (
        rows.groupBy(*key)
        .count()
        .where(
            f"-expm1(-{build_spacing_expr('0L')}) < {_sampling_threshold(size, total)}"
        )
    )
    draws_df = add_columns(
        candidate_keys,
        {"_draw": f"explode(sequence(0L, least(count, {size}) - 1))"},
        {
            "_wait": f"sum({build_spacing_expr('_draw')}) OVER ({partition_by} ORDER BY _draw)"
        },
        {
            "_place": f"({seeded_choice('count', seed, 'copy', *key)} + _draw * {_STRIDE}) % count"
        },
    )
    sampled_keys = sample_rows(draws_df, size, total, "-expm1(-_wait)").select(
        *key, "rank_no", "_place"
    )
    broadcast_keys = broadcast(
        rows.sparkSession.createDataFrame(sampled_keys.toArrow())
    )
    columns = list(map(quoted, rows.columns))
    distinct_df = add_columns(
        null_safe_join(rows, broadcast_keys, key, "semi")
        .groupBy(*columns)
        .agg(expr("count(*) _copies")),
        {"_end": f"sum(_copies) OVER ({partition_by} ORDER BY {', '.join(columns)})"},
    )
    matched_df = null_safe_join(distinct_df, broadcast_keys, key, "inner")
    return matched_df.where("_place BETWEEN _end - _copies AND _end - 1").select(
        "rank_no", *columns
    )


def sample_rows(rows: DataFrame, size: int, total: int, uniform_expr: str) -> DataFrame:
    """Select the ``size`` of ``total`` rows with the lowest ``uniform_expr``, adding ``rank_no``.

    Values far above the expected cutoff are filtered out during the scan, so the input to the
    final top-N step scales with ``size`` rather than with the number of partitions.
    """
    candidates = add_columns(rows, {"_lot": uniform_expr}).where(
        f"_lot < {_sampling_threshold(size, total)}"
    )
    return top_n_rows(candidates, ["_lot"], size).drop("_lot")


def _sampling_threshold(size: int, total: int) -> str:
    """Return a threshold 12 standard deviations above the expected largest sampled value."""
    return double((size + 12 * math.sqrt(size) + 100) / max(total, 1))


def _number_rows_by_time(
    rows: DataFrame, time_column: str, key: str, test_share: float
) -> tuple[DataFrame, int]:
    require_columns(rows.columns, [time_column, key], "A split by time")
    train_share = 1 - _to_exact_fraction(test_share)
    numbered = number_rows(rows, [asc_nulls_last(time_column), key])
    return numbered.rows, math.floor(numbered.total * train_share)


def _systematic_sample_predicate(index_expr: str, sample_size: int, places: int) -> str:
    """Build a predicate matching exactly ``sample_size`` indices from 0 to ``places - 1``."""
    if sample_size * places >= 2**63:
        index_expr = f"CAST({index_expr} AS DECIMAL(18))"
    return f"{index_expr} * {sample_size}L % {places}L < {sample_size}L"


def _to_exact_fraction(test_share: float) -> Fraction:
    if not 0 < test_share < 1:
        raise ValueError(
            f"The test share lies strictly between 0 and 1, not at {test_share}"
        )
    return Fraction(str(test_share))


def _class_value_expr(exprs: Mapping[int, str], default: str) -> str:
    return f"IF(is_fraud = 1, {exprs.get(1, default)}, {exprs.get(0, default)})"
