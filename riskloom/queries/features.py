"""Queries that clean payments, fit feature state, and compute features and rule-based risk."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskloom.functions.expressions import text
from riskloom.functions.risk import INDICATOR_WEIGHTS
from riskloom.models.payment_features import (
    BASE_FEATURES,
    PATTERN_FEATURES,
    RULE_FEATURES,
    PaymentFeatureModel,
    PaymentFeatures,
)
from riskloom.operators import amounts, categories, locations, signals, velocity
from riskloom.operators.activity import with_customer_activity
from riskloom.operators.cleaning import clean_payments, fill_missing_names
from riskloom.operators.ordering import top_n_rows
from riskloom.operators.quantiles import approximate_percentiles
from riskloom.operators.scaling import feature_matrix
from riskloom.operators.skew import LookupTable
from riskloom.runtime import run_concurrently, new_output_path
from riskloom.sources.folders import (
    get_latest_committed_path,
    new_write,
    publish,
    read_published,
)
from riskloom.sources.schemas import load_table
from riskloom.sources.stores import LocationStore


def fit_and_save_feature_state(
    spark: SparkSession, data_dir: str, estimator: PaymentFeatures, output: str
) -> PaymentFeatureModel:
    """Fit the feature state on the history, save it under ``state`` and return it reloaded."""
    _save_state(spark, estimator.fit(_load_history(spark, data_dir)), output)
    return PaymentFeatureModel.load(
        spark, get_latest_committed_path(spark, f"{output}/state")
    )


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the history's missing amounts with the median and categoricals with ``unknown``."""
    return clean_payments(load_table(spark, data_dir, "transactions"))


def fit_amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the historical median, mean, scale and high-amount threshold reused in scoring."""
    history = _load_history(spark, data_dir)
    stats = amounts.compute_amount_stats(
        history, percentile=amounts.HIGH_AMOUNT_PERCENTILE
    )
    return stats.drop("sample_scale").withColumnRenamed("high_amount_cut", "p95_amount")


def amount_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 95th and 99th percentiles of historical amounts in a single pass."""
    return approximate_percentiles(
        _load_history(spark, data_dir), "amount", [50, 95, 99]
    )


def fit_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of historical amounts per merchant category."""
    return categories.category_amounts(clean_transactions(spark, data_dir))


def fit_category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an integer code to each category, transaction type and channel in the history."""
    return categories.category_vocabulary(_load_history(spark, data_dir))


def fit_known_locations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store and return each customer's historical payment locations."""
    store = LocationStore(spark, output or new_output_path(spark, "locations"))
    store.fit(_load_history(spark, data_dir))
    return locations.collect_customer_locations(store.read().drop("outcome"))


def refit_known_locations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the history's location profile, then upsert the customers of the new payments."""
    store = LocationStore(spark, output or new_output_path(spark, "locations"))
    store.fit(_load_history(spark, data_dir))
    store.refit(_load_new_payments(spark, data_dir))
    return locations.collect_customer_locations(store.read()).select(
        "customer_id", "locations", "outcome"
    )


def base_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12 base features for each historical payment."""
    return _compute_history_features(spark, data_dir, BASE_FEATURES)


def behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20 behavioural features for each historical payment."""
    return _compute_history_features(
        spark, data_dir, [*velocity.velocity_columns(), *PATTERN_FEATURES]
    )


def velocity_features(
    spark: SparkSession,
    data_dir: str,
    window_sizes: Sequence[int] = velocity.WINDOW_SIZES,
) -> DataFrame:
    """Compute the rolling mean, standard deviation and maximum of each customer's amounts."""
    cleaned_df = clean_transactions(spark, data_dir).select(
        "transaction_id", "customer_id", "txn_time", "amount"
    )
    velocity_df = velocity.with_velocity(
        cleaned_df, ["txn_time", "transaction_id"], window_sizes
    )
    return velocity_df.drop("txn_time", "amount")


def customer_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer frequency, location, hour and amount features per historical payment."""
    calendar_df = signals.with_calendar_features(clean_transactions(spark, data_dir))
    return signals.with_rapid_succession(with_customer_activity(calendar_df)).select(
        "transaction_id",
        "customer_id",
        "transaction_frequency",
        "rapid_succession",
        "location_count",
        "transactions_same_hour",
        "amount_deviation",
    )


def training_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the labelled table of 32 finite features as ``matrix``, plus the fitted ``state``."""
    output = output or new_output_path(spark, "training-matrix")
    state, features_df = PaymentFeatures().fit_transform(_load_history(spark, data_dir))
    matrix = feature_matrix(
        features_df, state.feature_columns, ["transaction_id", "is_fraud"]
    )
    tables = {
        "matrix": matrix.selectExpr(
            "transaction_id", *state.feature_columns, "is_fraud"
        )
    }
    run_concurrently(
        spark,
        partial(publish, spark, output, tables),
        partial(_save_state, spark, state, output),
    )
    return read_published(spark, output, "matrix")


def base_features_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12 base features for new payments, using the history's scaler and encodings."""
    features_df = _compute_new_payment_features(spark, data_dir, BASE_FEATURES)
    return features_df.select("arrival_no", "transaction_id", *BASE_FEATURES)


def scoring_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save and reload the history's state, then compute the 32 finite features for new payments."""
    output = output or new_output_path(spark, "scoring-matrix")
    state = fit_and_save_feature_state(spark, data_dir, PaymentFeatures(), output)
    return _build_scoring_matrix(state, _load_new_payments(spark, data_dir))


def per_batch_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the batch-dependent features separately for each ``batch_id``."""
    imputed_df = amounts.fill_amounts(_load_new_payments(spark, data_dir), ["batch_id"])
    return with_customer_activity(
        signals.with_calendar_features(imputed_df), ["batch_id"]
    ).select(
        "arrival_no",
        "batch_id",
        "amount",
        "amount_zscore",
        "transaction_frequency",
        "amount_deviation",
        "location_count",
        "transactions_same_hour",
    )


def features_without_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 32 features for new payments with ``customer_id`` dropped from the input."""
    state = PaymentFeatures().fit(_load_history(spark, data_dir))
    return _build_scoring_matrix(
        state, _load_new_payments(spark, data_dir).drop("customer_id")
    )


def features_with_absent_columns(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("txn_time", "amount", "location", "merchant_category"),
) -> DataFrame:
    """Compute the 32 features for new payments, dropping each of ``columns`` in turn."""
    state = PaymentFeatures().fit(_load_history(spark, data_dir))
    payments = _load_new_payments(spark, data_dir)

    def build_matrix_without(column: str) -> DataFrame:
        matrix = _build_scoring_matrix(state, payments.drop(column))
        return matrix.selectExpr(f"{text(column)} AS absent_column", "*")

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(build_matrix_without, c) for c in columns)),
    )


def amount_pattern_features(
    spark: SparkSession,
    data_dir: str,
    percentile: float = amounts.HIGH_AMOUNT_PERCENTILE,
) -> DataFrame:
    """Compute round-amount and high-amount flags and the category mean ratio for new payments."""
    history = _load_history(spark, data_dir)
    profile, imputed_df = run_concurrently(
        spark,
        partial(amounts.AmountProfile.fit, history, percentile),
        partial(amounts.fill_amounts, _load_new_payments(spark, data_dir)),
    )
    category_stats = LookupTable.build(
        categories.category_amounts(profile.fill(history))
    )
    return categories.with_category_ratio(
        profile.with_features(imputed_df), category_stats
    ).select(
        "arrival_no",
        "amount",
        "amount_is_round",
        "amount_above_p95",
        "amount_ratio_to_category_mean",
    )


def new_location_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag new payments made by a known customer at a location not in their history."""
    payments = _load_new_payments(spark, data_dir).select(
        "arrival_no", *locations.LOCATION_KEYS
    )
    profile = locations.known_locations(_load_history(spark, data_dir))
    return locations.with_new_location_flag(
        payments, locations.find_new_locations(payments, profile)
    )


def heuristic_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six risk indicators and their weighted heuristic score for each new payment."""
    risk_columns = [*INDICATOR_WEIGHTS, "risk_score_heuristic"]
    return _compute_new_payment_features(spark, data_dir, risk_columns).select(
        "arrival_no", "transaction_id", *risk_columns
    )


def risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the human-readable risk factors for each new payment."""
    factors_df = signals.with_contributing_factors(
        _compute_new_payment_features(spark, data_dir, RULE_FEATURES)
    )
    return factors_df.select("arrival_no", "transaction_id", "contributing_factors")


def riskiest_new_transactions(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the top new payments by heuristic risk score, with their contributing factors."""
    # Round so that floating-point error does not break ties between equal indicator sums.
    order_by = [
        expr("round(risk_score_heuristic, 2)").desc(),
        "transaction_id",
        "arrival_no",
    ]
    top_payments = top_n_rows(
        _compute_new_payment_features(spark, data_dir, RULE_FEATURES), order_by, count
    )
    return signals.with_contributing_factors(top_payments).select(
        "rank_no",
        "arrival_no",
        "transaction_id",
        "customer_id",
        "amount",
        "risk_score_heuristic",
        "contributing_factors",
    )


def _load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_missing_names(load_table(spark, data_dir, "transactions"))


def _load_new_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_missing_names(load_table(spark, data_dir, "new_transactions"))


def _compute_history_features(
    spark: SparkSession, data_dir: str, feature_names: Sequence[str]
) -> DataFrame:
    _, features_df = PaymentFeatures(only=feature_names).fit_transform(
        _load_history(spark, data_dir)
    )
    return features_df.selectExpr("transaction_id", *feature_names)


def _compute_new_payment_features(
    spark: SparkSession, data_dir: str, feature_names: Sequence[str]
) -> DataFrame:
    state = PaymentFeatures(only=feature_names).fit(_load_history(spark, data_dir))
    return state.transform(_load_new_payments(spark, data_dir))


def _build_scoring_matrix(state: PaymentFeatureModel, payments: DataFrame) -> DataFrame:
    return feature_matrix(
        state.transform(payments), state.feature_columns, ["arrival_no"]
    )


def _save_state(spark: SparkSession, state: PaymentFeatureModel, output: str) -> None:
    with new_write(spark, f"{output}/state") as path:
        state.save(spark, path)
