"""Feature engineering for the 12 base and 20 behavioural payment features.

The amount scaler, high-amount threshold, category codes and means, and each customer's known
locations are fitted once and reused. Everything else is computed per batch: the median used to
impute missing amounts, the z-score, and the per-customer counts and rolling aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import require_columns
from riskloom.functions.expressions import add_columns, double
from riskloom.functions.numeric import nan_to_null
from riskloom.functions.risk import INDICATOR_WEIGHTS
from riskloom.models.stages import BaseEstimator
from riskloom.operators import activity, categories, locations, signals, velocity
from riskloom.operators.amounts import (
    HIGH_AMOUNT_PERCENTILE,
    AmountProfile,
    fill_amounts,
)
from riskloom.operators.cleaning import absent_flag_name, conform_inputs
from riskloom.operators.skew import SkewedKeys, LookupTable
from riskloom.runtime import run_concurrently
from riskloom.sources.folders import (
    read_completed_parquet,
    read_settings,
    write_settings,
)

# Feature names in model order; the rolling window features go between these two lists.
BASE_FEATURES = (
    "amount_normalized",
    "hour_of_day",
    "day_of_week",
    "is_weekend",
    "is_night_transaction",
    "transaction_frequency",
    "amount_deviation",
    "amount_log",
    "amount_zscore",
    "merchant_category_encoded",
    "transaction_type_encoded",
    "channel_encoded",
)
PATTERN_FEATURES = (
    "location_count",
    "is_new_location",
    "amount_is_round",
    "amount_above_p95",
    "amount_ratio_to_category_mean",
    "hour_sin",
    "hour_cos",
    "transactions_same_hour",
    "rapid_succession",
    "high_amount_night",
    "risk_score_heuristic",
)

# Features used for the rule-based score and the human-readable explanations.
RULE_FEATURES = (
    *INDICATOR_WEIGHTS,
    "amount_deviation",
    "amount_ratio_to_category_mean",
    "risk_score_heuristic",
)


class PaymentFeatures(BaseEstimator):
    """Fits the feature state on historical payments. Labels are not used.

    Args:
        frame_sizes: Rolling window sizes, in number of payments.
        percentile: Percentile of historical amounts above which an amount is flagged as high.
        only: Optional feature subset. Also limits which state is fitted and looked up.
    """

    def __init__(
        self,
        frame_sizes: Sequence[int] = velocity.WINDOW_SIZES,
        percentile: float = HIGH_AMOUNT_PERCENTILE,
        only: Collection[str] | None = None,
    ) -> None:
        super().__init__()
        all_features = [
            *BASE_FEATURES,
            *velocity.velocity_columns(frame_sizes),
            *PATTERN_FEATURES,
        ]
        require_columns(all_features, only or (), "The feature set")
        self.feature_columns = [
            name for name in all_features if only is None or name in only
        ]
        self.frame_sizes = [
            s for s in frame_sizes if self._wants(*velocity.velocity_columns([s]))
        ]
        self.percentile = percentile

    def _fit(self, dataset: DataFrame) -> PaymentFeatureModel:
        history = conform_inputs(dataset)
        encoded_columns = [
            name
            for name in categories.ENCODED_COLUMNS
            if name in dataset.columns and self._wants(f"{name}_encoded")
        ]

        def fit_amounts() -> tuple[AmountProfile, LookupTable | None]:
            profile = AmountProfile.fit(history, self.percentile)
            if not self._wants("amount_ratio_to_category_mean"):
                return profile, None
            return profile, LookupTable.build(
                categories.category_amounts(profile.fill(history))
            )

        def fit_vocabulary() -> LookupTable | None:
            if not encoded_columns:
                return None
            return LookupTable.measure(
                categories.category_vocabulary(history, encoded_columns)
            )

        spark = dataset.sparkSession
        (amounts, category_means), vocabulary = run_concurrently(
            spark, fit_amounts, fit_vocabulary
        )
        needs_locations = self._wants("is_new_location", "risk_score_heuristic")
        return PaymentFeatureModel(
            feature_columns=self.feature_columns,
            frame_sizes=self.frame_sizes,
            encoded_columns=encoded_columns,
            amounts=amounts,
            vocabulary=vocabulary,
            category_amounts=category_means,
            known_locations=(
                locations.known_locations(history) if needs_locations else None
            ),
        )

    def fit_transform(
        self, history: DataFrame
    ) -> tuple[PaymentFeatureModel, DataFrame]:
        """Fit on ``history`` and add its features without recomputing its statistics."""
        model, skewed_keys = run_concurrently(
            history.sparkSession,
            partial(self.fit, history),
            partial(_find_skewed_customers, history, ()),
        )
        imputed = model.amounts.fill(conform_inputs(history))
        df = _with_batch_features(imputed, skewed_keys, (), self.frame_sizes)
        return model, model.with_fitted_features(
            _with_default_location_flag(df), history.columns
        )

    def _wants(self, *features: str) -> bool:
        return any(name in self.feature_columns for name in features)


class PaymentFeatureModel(Model):
    """Adds features to payments using fitted state, which is never updated by a transform.

    Undefined features are null, for example when the timestamp or customer is missing; the
    feature matrix fills these with 0. Lookup tables that no selected feature needs are None.
    """

    def __init__(
        self,
        feature_columns: Sequence[str],
        frame_sizes: Sequence[int],
        encoded_columns: Sequence[str],
        amounts: AmountProfile,
        vocabulary: LookupTable | None = None,
        category_amounts: LookupTable | None = None,
        known_locations: DataFrame | None = None,
    ) -> None:
        super().__init__()
        self.feature_columns = list(feature_columns)
        self.frame_sizes = list(frame_sizes)
        self.encoded_columns = list(encoded_columns)
        self.amounts = amounts
        self.vocabulary = vocabulary
        self.category_amounts = category_amounts
        self.known_locations = known_locations

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.transform_batches(dataset, by=())

    def transform_batches(self, payments: DataFrame, by: Sequence[str]) -> DataFrame:
        """Compute features for multiple batches at once, using ``by`` as the batch key."""
        inputs = conform_inputs(payments)
        imputed, skewed_keys, add_location_flag = run_concurrently(
            payments.sparkSession,
            partial(fill_amounts, inputs, by),
            partial(_find_skewed_customers, payments, by),
            partial(self._new_location_step, inputs, payments.columns),
        )
        df = _with_batch_features(imputed, skewed_keys, by, self.frame_sizes)
        return self.with_fitted_features(add_location_flag(df), payments.columns)

    def transform_alone(self, payments: DataFrame) -> DataFrame:
        """Compute features, treating each payment as a single-row batch.

        Expects the output of :func:`riskloom.sources.requests.requests_to_payments`, where a null
        name means the field was omitted and ``customer_absent`` distinguishes an omitted customer
        from an explicit null.
        """
        amount_exprs = {"amount": nan_to_null("amount"), "amount_zscore": double(None)}
        df = signals.with_calendar_features(add_columns(payments, amount_exprs))
        df = activity.with_single_payment_activity(df, "customer_absent")
        df = velocity.with_single_payment_velocity(df, self.frame_sizes)
        add_location_flag = self._new_location_step(payments, payments.columns)
        return self.with_fitted_features(add_location_flag(df), payments.columns)

    def with_fitted_features(
        self, rows: DataFrame, source_columns: Collection[str]
    ) -> DataFrame:
        """Add fitted features and risk indicators to rows that already have batch features.

        ``source_columns`` lists the original input columns; lookups are skipped for any others.
        """
        encoded_columns = [
            name for name in self.encoded_columns if name in source_columns
        ]
        rows = categories.with_category_codes(rows, self.vocabulary, encoded_columns)
        if self.category_amounts is not None and "merchant_category" in source_columns:
            rows = categories.with_category_ratio(rows, self.category_amounts)
        else:
            rows = add_columns(rows, {"amount_ratio_to_category_mean": "0D"})
        return signals.with_risk_indicators(self.amounts.with_features(rows))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fitted state to ``path``, which must not already exist."""
        tables = {
            "vocabulary": self.vocabulary and self.vocabulary.rows,
            "category_amounts": self.category_amounts and self.category_amounts.rows,
            "known_locations": self.known_locations,
        }
        fitted_tables = {name: df for name, df in tables.items() if df is not None}
        writes = (
            partial(df.write.parquet, f"{path}/{name}")
            for name, df in fitted_tables.items()
        )
        run_concurrently(spark, *writes)
        metadata = {
            "feature_columns": self.feature_columns,
            "frame_sizes": self.frame_sizes,
            "encoded_columns": self.encoded_columns,
            "amounts": asdict(self.amounts),
            "tables": {
                name: df.schema.toNullable().toDDL()
                for name, df in fitted_tables.items()
            },
        }
        write_settings(spark, f"{path}/payment_features.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PaymentFeatureModel:
        """Load the fitted state from ``path``. The original training data is not required."""
        metadata = read_settings(spark, f"{path}/payment_features.json")
        schemas = metadata.pop("tables")

        def read_table(name: str) -> DataFrame | LookupTable:
            df = read_completed_parquet(spark, f"{path}/{name}", schemas[name])
            return df if name == "known_locations" else LookupTable.measure(df)

        tables = run_concurrently(
            spark, *(partial(read_table, name) for name in schemas)
        )
        amounts = AmountProfile(**metadata.pop("amounts"))
        return cls(**metadata, amounts=amounts, **dict(zip(schemas, tables)))

    def _new_location_step(
        self, inputs: DataFrame, source_columns: Collection[str]
    ) -> Callable[[DataFrame], DataFrame]:
        if self.known_locations is None or not set(locations.LOCATION_KEYS) <= set(
            source_columns
        ):
            return _with_default_location_flag
        new_locations = locations.find_new_locations(inputs, self.known_locations)
        return partial(
            locations.with_new_location_flag, places=new_locations, keys_from=inputs
        )


def _with_default_location_flag(rows: DataFrame) -> DataFrame:
    return add_columns(rows, {"is_new_location": "0"})


def _find_skewed_customers(payments: DataFrame, by: Sequence[str]) -> SkewedKeys | None:
    """Find skewed customer keys per batch, or return None if there is no ``customer_id`` column."""
    if "customer_id" not in payments.columns:
        return None
    return SkewedKeys.find(conform_inputs(payments), activity.customer_keys(by))


def _with_batch_features(
    imputed: DataFrame,
    skewed_keys: SkewedKeys | None,
    by: Sequence[str],
    frame_sizes: Sequence[int],
) -> DataFrame:
    def with_anonymous_features(anonymous_df: DataFrame) -> DataFrame:
        velocity_defaults = dict.fromkeys(velocity.velocity_columns(frame_sizes), "0D")
        return add_columns(
            activity.with_batch_activity(anonymous_df, by), velocity_defaults
        )

    df = signals.with_calendar_features(imputed)
    if skewed_keys is None:
        return with_anonymous_features(df)
    transforms = [activity.activity_step(skewed_keys.keys)]
    if frame_sizes:
        tiebreaker = [
            name for name in ("arrival_no", "transaction_id") if name in df.columns
        ][:1]
        order_by = ["txn_time", *(tiebreaker or ["amount"])]
        transforms.append(
            velocity.build_velocity_transform(skewed_keys.keys, order_by, frame_sizes)
        )
    absent_flag = absent_flag_name("customer_id")
    if absent_flag not in df.columns:
        return skewed_keys.per_group(df, *transforms)
    identified_df = skewed_keys.per_group(df.where(f"NOT {absent_flag}"), *transforms)
    return identified_df.unionByName(with_anonymous_features(df.where(absent_flag)))
