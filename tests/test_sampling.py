from __future__ import annotations

import math
from collections import Counter
from datetime import datetime

import pytest

from riskloom.errors import MissingColumnsError
from riskloom.operators import sampling
from riskloom.queries import datasets
from riskloom.sources.schemas import load_table
from tests.support import assert_same_rows, table, tuples


def make_labelled_df(spark, legitimate_count, fraud_count):
    rows = [
        (f"t{n}", int(n < fraud_count)) for n in range(legitimate_count + fraud_count)
    ]
    return table(spark, rows, "transaction_id STRING, is_fraud INT")


def shuffle_classes(df, seed=42):
    return sampling.ShuffledClasses.of(df, ["transaction_id"], seed)


@pytest.mark.parametrize(
    ("legitimate", "frauds", "held_out"),
    [
        (980, 21, (197, 4)),
        (95, 9, (19, 2)),
        (7, 0, (2, 0)),
        (0, 1, (0, 1)),
        (0, 0, (0, 0)),
    ],
)
def test_holdout_is_allocated_by_largest_remainder(spark, legitimate, frauds, held_out):
    split_df = shuffle_classes(make_labelled_df(spark, legitimate, frauds)).with_split()
    split_rows = tuples(split_df.select("is_fraud", "split"))
    assert len(split_rows) == legitimate + frauds
    assert (split_rows.count((0, "test")), split_rows.count((1, "test"))) == held_out


@pytest.mark.usefixtures("as_if_huge")
def test_duplicate_rows_are_split_proportionally(spark, odd_data):
    rows = tuples(datasets.stratified_split(spark, odd_data))
    assert sum(split == "test" for *_, split in rows) == math.ceil(len(rows) / 5)
    assert 23 <= rows.count(("T-copied", 0, "test")) <= 25


def test_split_does_not_overflow_at_a_trillion_rows(spark):
    last_rows = spark.range(10**12 - 500, 10**12).selectExpr(
        "id AS row_no", "0 AS is_fraud"
    )
    split_df = sampling.ShuffledClasses(last_rows, {0: 10**12}).with_split()
    assert split_df.where("split = 'test'").count() == 100


@pytest.mark.usefixtures("as_if_huge")
def test_folds_are_balanced_per_class_and_overall(spark, odd_data):
    rows = tuples(datasets.stratified_folds(spark, odd_data))
    for labels in ({0}, {1}, {0, 1}):
        sizes = Counter(fold for _, label, fold in rows if label in labels)
        assert sorted(sizes) == [0, 1, 2, 3, 4]
        assert max(sizes.values()) - min(sizes.values()) <= 1


def test_sampling_depends_on_seed_not_row_order(spark, odd_data):
    transactions = load_table(spark, odd_data, "transactions").select(
        "transaction_id", "is_fraud"
    )
    reordered = transactions.repartition(5).sortWithinPartitions(
        transactions["transaction_id"].desc()
    )
    for sampler in (
        lambda df, seed: shuffle_classes(df, seed).with_split(),
        lambda df, seed: sampling.seeded_sample(df, 20, ["transaction_id"], seed),
    ):
        baseline = sorted(tuples(sampler(transactions, 42)))
        assert sorted(tuples(sampler(reordered, 42))) == baseline
        assert sorted(tuples(sampler(transactions, 43))) != baseline


def test_sample_larger_than_table_returns_all_rows(spark, odd_data):
    all_rows = tuples(load_table(spark, odd_data, "transactions"))
    assert_same_rows(
        tuples(datasets.seeded_sample(spark, odd_data, size=1000)), all_rows
    )
    assert datasets.seeded_sample(spark, odd_data).count() == 20


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(30_000).selectExpr("IF(id % 3 = 0, -1, id) AS key")
    key_counts = Counter(
        key for (key,) in tuples(sampling.seeded_sample(df, 900, ["key"]))
    )
    assert key_counts.total() == 900
    assert 250 <= key_counts.pop(-1) <= 350
    assert set(key_counts.values()) == {1}


@pytest.mark.parametrize("test_share", [0.05, 0.3, 0.5, 0.99])
def test_temporal_split_implementations_agree_at_any_cutoff(spark, test_share):
    timestamps = [
        None,
        datetime(2025, 3, 9, 2, 30, 0, 1),
        datetime(2025, 3, 9, 2, 30),
        None,
    ]
    df = table(
        spark,
        [(-n, timestamps[n % 4]) for n in range(40)],
        "id BIGINT, at TIMESTAMP_NTZ",
    )
    row_number_split = sampling.temporal_split(df, "at", "id", test_share)
    cutoff_split = sampling.split_at_time(df, "at", "id", test_share)
    assert_same_rows(tuples(cutoff_split), tuples(row_number_split.drop("row_no")))
    assert cutoff_split.where("split = 'test'").count() == math.ceil(40 * test_share)


def test_invalid_arguments_are_rejected(spark):
    df = make_labelled_df(spark, 3, 1)
    with pytest.raises(MissingColumnsError):
        sampling.temporal_split(df, "txn_time", "transaction_id")
    with pytest.raises(ValueError, match="test share"):
        shuffle_classes(df).with_split(1.0)
    with pytest.raises(ValueError, match="label"):
        sampling.class_counts(df.selectExpr("nullif(is_fraud, 1) AS is_fraud"))
