"""Queries that profile the labelled tables and split them for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.randomness import DEFAULT_SEED
from riskloom.operators import profiles, sampling
from riskloom.operators.cleaning import clean_payments
from riskloom.sources.schemas import load_table


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraudulent and legitimate rows in both labelled tables and in each card split."""
    cards = load_table(spark, data_dir, "card_transactions")
    card_counts = profiles.class_balance(
        sampling.split_at_time(cards, "elapsed_seconds", "row_id")
    )
    payment_counts = profiles.class_balance(_labels(spark, data_dir))
    return payment_counts.selectExpr("'transactions' AS dataset", "*").union(
        card_counts.selectExpr("'card_transactions'", "*")
    )


def hourly_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraudulent and legitimate payments by hour of day."""
    return profiles.hourly_class_counts(load_table(spark, data_dir, "transactions"))


def weekday_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by day of week."""
    return profiles.weekday_fraud_rate(load_table(spark, data_dir, "transactions"))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of amounts per class after imputing missing values."""
    cleaned_df = clean_payments(load_table(spark, data_dir, "transactions"))
    return profiles.histogram(cleaned_df, "amount", ["is_fraud"])


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    test_fraction: float = sampling.TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly split the history into train and test sets, stratified by fraud label."""
    return (
        _load_shuffled_classes(spark, data_dir, seed)
        .with_split(test_fraction)
        .drop("row_no")
    )


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    folds: int = sampling.NUM_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly assign the history to equal-sized folds, stratified by fraud label."""
    return (
        _load_shuffled_classes(spark, data_dir, seed).with_folds(folds).drop("row_no")
    )


def seeded_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible random sample of the history for spot checks."""
    history = load_table(spark, data_dir, "transactions")
    return sampling.seeded_sample(history, size, ["transaction_id"], seed)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add class weights that give fraudulent and legitimate payments equal total weight."""
    return sampling.with_class_weights(_labels(spark, data_dir))


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "transactions").select(
        "transaction_id", "is_fraud"
    )


def _load_shuffled_classes(
    spark: SparkSession, data_dir: str, seed: int
) -> sampling.ShuffledClasses:
    return sampling.ShuffledClasses.of(
        _labels(spark, data_dir), ["transaction_id"], seed
    )
