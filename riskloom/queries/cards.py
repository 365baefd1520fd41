"""Card payment queries: features, temporal train/test split and fraud oversampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.randomness import DEFAULT_SEED
from riskloom.models.card_features import DERIVED_CARD_FEATURES, CardFeatures
from riskloom.operators import neighbours, oversampling, sampling
from riskloom.operators.neighbour_graph import approximate_neighbours
from riskloom.operators.scaling import feature_matrix
from riskloom.plans.training import prepare_cards
from riskloom.runtime import new_output_path
from riskloom.sources.folders import publish
from riskloom.sources.readers import read_cards
from riskloom.sources.schemas import table_path


def load_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``card_transactions`` and validate that it has the required columns."""
    return read_cards(
        spark, spark.read.parquet(table_path(data_dir, "card_transactions"))
    )


def card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute finite model features for each card payment, scaled over the whole table."""
    cards = load_cards(spark, data_dir)
    state = CardFeatures().fit(cards)
    matrix = feature_matrix(
        state.transform(cards), state.feature_columns, ["row_id", "is_fraud"]
    )
    return matrix.selectExpr("row_id", *state.feature_columns, "is_fraud")


def card_features_train_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute derived features for the test split, with scaling fitted on the training split."""
    split = sampling.split_at_time(
        load_cards(spark, data_dir), "elapsed_seconds", "row_id"
    )
    state = CardFeatures().fit(split.where("split = 'train'"))
    return state.transform(split.where("split = 'test'")).select(
        "row_id", *DERIVED_CARD_FEATURES
    )


def temporal_split(
    spark: SparkSession, data_dir: str, test_fraction: float = sampling.TEST_FRACTION
) -> DataFrame:
    """Assign each card payment a chronological row number and a train/test split."""
    cards = load_cards(spark, data_dir).select("row_id", "elapsed_seconds", "is_fraud")
    return sampling.temporal_split(cards, "elapsed_seconds", "row_id", test_fraction)


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest same-class neighbours of each fraud in the training split."""
    return neighbours.nearest_neighbours(
        _load_training_split(spark, data_dir).where("is_fraud = 1")
    )


def minority_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each training fraud's five nearest fraud neighbours at bounded cost per row."""
    return approximate_neighbours(
        _load_training_split(spark, data_dir).where("is_fraud = 1")
    )


def oversample_minority(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Oversample training frauds, write ``balanced_training_set`` and return the synthetic rows."""
    train_df = _load_training_split(spark, data_dir)
    synthetic_df = oversampling.generate_synthetic_frauds(train_df, seed)
    tables = {
        "balanced_training_set": oversampling.balanced_training_set(
            train_df, synthetic_df
        )
    }
    publish(spark, output or new_output_path(spark, "oversampling"), tables)
    return synthetic_df


def _load_training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    _, prepared_df = prepare_cards(load_cards(spark, data_dir))
    return prepared_df.where("split = 'train'")
