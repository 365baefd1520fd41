"""Correctness and partition balance tests for ordering, quantiles and skew handling."""

from __future__ import annotations

import math
import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from riskloom import settings
from riskloom.operators.amounts import compute_amount_stats
from riskloom.operators.ordering import (
    build_range_predicates,
    number_rows,
    with_running_totals,
)
from riskloom.operators.quantiles import approximate_percentiles, order_statistics
from riskloom.operators.skew import LookupTable
from riskloom.operators.velocity import with_velocity
from tests.support import (
    assert_same_rows,
    collect_column,
    configured,
    physical_plan,
    table,
    tuples,
)


def largest_task_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("as_if_huge")
def test_duplicate_rows_are_numbered_across_partitions(spark):
    df = spark.range(0, 6000, 1, 12).selectExpr("IF(id % 10 = 0, id, 3000) AS key")
    numbered = number_rows(df, ["key"])
    assert numbered.total == 6000
    assert collect_column(numbered.rows, "row_no", order_by="row_no") == list(
        range(1, 6001)
    )
    assert collect_column(numbered.rows, "key", order_by="row_no") == collect_column(
        df, "key", order_by="key"
    )
    assert largest_task_share(numbered.rows) < 0.45


@pytest.mark.usefixtures("as_if_huge")
def test_running_totals_reset_per_group_and_span_partitions(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice([None, "a", *"bbbbbb", "c"]), n, rng.randint(-9, 99))
        for n in range(500)
    ]
    aggs = {"total": ("sum", "x"), "highest": ("max", "x")}
    result = with_running_totals(
        table(spark, rows, "g STRING, n INT, x INT"), ["n"], aggs, ["g"]
    )
    expected = []
    for group in (None, "a", "b", "c"):
        group_rows = [row for row in rows if row[0] == group]
        values = [row[2] for row in group_rows]
        cumulative = zip(group_rows, accumulate(values), accumulate(values, max))
        expected += [(*row, total, maximum) for row, total, maximum in cumulative]
    assert_same_rows(tuples(result), expected)


@pytest.mark.usefixtures("as_if_huge")
def test_running_totals_keep_partitions_balanced(spark):
    result = with_running_totals(
        spark.range(0, 4000, 1, 8), ["id"], {"total": ("sum", "id")}
    )
    assert collect_column(result, "total", order_by="id") == list(
        accumulate(range(4000))
    )
    assert largest_task_share(result.where("total >= 0")) < 0.35


def test_range_predicates_cover_every_row_once(spark):
    df = spark.range(1000).selectExpr("id % 10 - 3 AS batch")
    sizes = [
        df.where(predicate).count()
        for predicate in build_range_predicates(df, "batch", 3)
    ]
    assert len(sizes) == 3 and sum(sizes) == 1000 and min(sizes) >= 200


@pytest.mark.usefixtures("as_if_huge")
def test_order_statistics_are_exact_after_multiple_refinement_passes(spark):
    rng = np.random.default_rng(4)
    groups = {
        "spread": rng.lognormal(size=60_001),
        "mostly tied": np.concatenate([np.full(30_000, 2.0), rng.uniform(0, 4, 9_000)]),
        "two values": np.repeat([1.0, 2.0], 5_000),
        "single": np.array([7.0]),
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values, None, math.nan]
    ]
    ranks = {
        "least": "0",
        "middle": "(value_count - 1) DIV 2",
        "most": "value_count - 1",
    }
    result = order_statistics(
        table(spark, rows, "g STRING, x DOUBLE"), "x", ranks, by=["g"]
    )
    expected = []
    for name, values in groups.items():
        ordered, last = np.sort(values), len(values) - 1
        stats = [
            ordered[min(i + offset, last)]
            for i in (0, last // 2, last)
            for offset in (0, 1)
        ]
        expected.append((name, len(values) + 2, len(values), *stats))
    assert sorted(tuples(result)) == sorted(expected)


@pytest.mark.parametrize("percentile", [0, 30, 50, 62.5, 95, 100])
def test_amount_stats_match_median_imputed_values(spark, percentile):
    rng = np.random.default_rng(5)
    rows, expected = [], []
    for non_null_count in (1, 2, 3, 4, 9, 20):
        for null_count in (0, 1, 2, 15):
            name, amounts = f"{non_null_count}+{null_count}", rng.normal(
                50, 40, non_null_count
            )
            imputed = np.append(amounts, [np.median(amounts)] * null_count)
            stddevs = (
                (imputed.std(), imputed.std(ddof=1))
                if non_null_count > 1
                else (1.0, 1.0)
            )
            rows += [(name, amount) for amount in [*amounts, *[None] * null_count]]
            threshold = np.percentile(imputed, percentile)
            stats = [np.median(amounts), imputed.mean(), *stddevs, threshold]
            stats = list(map(float, stats))
            if len(imputed) == 1:
                stats[3] = None
            expected.append((name, len(imputed), null_count, *stats))
    payments = table(spark, rows, "batch STRING, amount DOUBLE")
    assert_same_rows(
        tuples(compute_amount_stats(payments, ["batch"], percentile)), expected
    )


def test_approximate_percentiles_are_within_rank_error_bound(spark):
    amounts = np.random.default_rng(6).lognormal(size=50_000).round(1)
    df = table(spark, [(x,) for x in [*amounts, None, math.nan]], "amount DOUBLE")
    for percentile, amount, count in tuples(
        approximate_percentiles(df, "amount", [50, 95, 99])
    ):
        assert count == len(amounts)
        assert (amounts < amount).mean() <= percentile / 100 + 0.001
        assert (amounts <= amount).mean() >= percentile / 100 - 0.001


@pytest.mark.usefixtures("as_if_huge")
def test_large_lookup_is_salted_and_small_lookup_is_broadcast(spark):
    key_expr = (
        "CASE WHEN id % 10 < 7 THEN 5 WHEN id % 10 = 7 THEN NULL ELSE id END AS key"
    )
    df = spark.range(0, 4000, 1, 32).selectExpr("id", key_expr)
    lookup = LookupTable.build(
        spark.range(2000).selectExpr("id AS key", "-id AS value")
    )
    expected = tuples(df.selectExpr("*", "IF(key < 2000, -key, NULL)"))

    salted = lookup.attach(df, ["key"])
    assert_same_rows(tuples(salted), expected)
    assert "SortMergeJoin" in physical_plan(salted)
    assert largest_task_share(salted) < 0.5

    with configured(spark, {settings.BROADCAST_BYTES.key: lookup.size_bytes}):
        broadcast = lookup.attach(df, ["key"])
    assert_same_rows(tuples(broadcast), expected)
    assert "hashpartitioning" not in physical_plan(broadcast)


@pytest.mark.usefixtures("as_if_huge")
def test_velocity_distributes_hot_key_even_when_window_exceeds_block_size(spark):
    df = spark.range(0, 2000, 1, 4).selectExpr(
        "'c' customer_id", "id", "double(id) amount"
    )
    result = with_velocity(df, ["id"], frame_sizes=[1, 30])
    expected_means = [(max(n - 29, 0) + n) / 2 for n in range(2000)]
    assert collect_column(result, "velocity_30_mean", order_by="id") == expected_means
    assert largest_task_share(result.where("velocity_1_std = 0")) < 0.45
