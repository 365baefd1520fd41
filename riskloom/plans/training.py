"""Train and evaluate detectors on payments, card payments or custom tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import require_columns
from riskloom.functions.expressions import add_columns, quoted
from riskloom.functions.parsing import parse_moment, parse_number
from riskloom.functions.risk import predicted_label
from riskloom.models.card_features import CardFeatureModel, CardFeatures
from riskloom.models.detectors import (
    CardDetector,
    Detector,
    PaymentDetector,
    TableDetector,
)
from riskloom.models.hybrid import (
    HybridForests,
    HybridModel,
    rank_features,
    training_examples,
)
from riskloom.models.payment_features import PaymentFeatureModel, PaymentFeatures
from riskloom.models.random_forest import PreparedTrainingData, cross_validate
from riskloom.models.stages import GivenFeatures
from riskloom.models.training_settings import DEFAULT_TRAINING, TrainingSettings
from riskloom.operators import evaluation, sampling
from riskloom.operators.profiles import class_balance
from riskloom.operators.scaling import feature_vectors
from riskloom.runtime import run_concurrently, materialize
from riskloom.sources.folders import publish
from riskloom.sources.readers import Source, read_cards, read_columns, read_payments

# Supported train/test split methods, named as they appear in reports.
TEMPORAL, STRATIFIED = SPLIT_METHODS = ("temporal", "random_stratified")


@dataclass(frozen=True)
class TrainingResult:
    """A trained detector and the data used to train and evaluate it.

    ``rows`` holds all real rows, with ``row_id``, ``features``, ``is_fraud`` and ``split``.
    ``examples`` is the training set, including synthetic rows. ``arranged`` is the materialized
    copy of ``rows`` used to fit the random forest, set only when cross-validation can reuse it.
    """

    detector: Detector
    rows: DataFrame
    examples: DataFrame
    settings: TrainingSettings
    split_method: str
    arranged: PreparedTrainingData | None = None

    @cached_property
    def held_out(self) -> DataFrame:
        """The test set with both forests' outputs and the predicted label."""
        outputs = self.detector.forests.outputs(self.rows.where("split = 'test'"))
        return add_columns(outputs, {"predicted_label": predicted_label()})

    def importances(self, top_n: int | None = None) -> DataFrame:
        forests = self.detector.forests
        spark = self.rows.sparkSession
        return rank_features(spark, forests.feature_columns, forests.classifier, top_n)

    def report(self) -> dict[str, DataFrame]:
        """Return tables summarizing the data and the random forest's holdout performance."""
        thresholds = evaluation.Thresholds.of(self.held_out, "fraud_probability")
        tables = {
            "class_balance": class_balance(self.rows),
            "metrics": thresholds.metrics().selectExpr(
                f"'{self.split_method}' split_method", "*"
            ),
            "pr_curve": thresholds.pr_curve(),
            "confusion_matrix": evaluation.confusion_matrix(self.held_out),
            "class_report": evaluation.class_report(self.held_out),
            "feature_importances": self.importances(),
        }
        if self.settings.oversample:
            tables["oversampling"] = self.examples.selectExpr(
                "count_if(NOT is_synthetic) AS rows_before", "count(*) AS rows_after"
            )
        if "fold" in self.rows.columns:
            reuse_holdout = (
                not self.settings.oversample and self._tested_on_first_fold()
            )
            tables["cross_validation"] = cross_validate(
                self.rows,
                self.settings,
                self.held_out if reuse_holdout else None,
                self.arranged,
            )
        return tables

    def _tested_on_first_fold(self) -> bool:
        return self.rows.where("(fold = 0) <> (split = 'test')").count() == 0

    def save(self, model_folder: str, report_folder: str) -> None:
        spark = self.rows.sparkSession
        run_concurrently(
            spark,
            partial(self.detector.save, spark, model_folder),
            lambda: publish(spark, report_folder, self.report()),
        )


def prepare_payments(
    payments: DataFrame,
    settings: TrainingSettings = DEFAULT_TRAINING,
    features: PaymentFeatures | None = None,
    keep: Sequence[str] = (),
) -> tuple[PaymentFeatureModel, DataFrame]:
    """Fit and compute features on all payments, then apply a stratified random split."""
    require_columns(payments.columns, ["is_fraud"], "The training input")
    feature_model, features_df = (features or PaymentFeatures()).fit_transform(payments)
    columns = ["transaction_id", "is_fraud", *keep]
    vectors = feature_vectors(features_df, feature_model.feature_columns, columns)
    dataset = _assign_stratified_splits(
        vectors, "transaction_id", settings, keys_from=payments
    )
    if settings.holds_out_first_fold:
        dataset = add_columns(dataset, {"split": "IF(fold = 0, 'test', 'train')"})
    return feature_model, dataset.withColumnRenamed("row_no", "row_id")


def prepare_unlabelled(
    payments: DataFrame, keep: Sequence[str] = ()
) -> tuple[PaymentFeatureModel, DataFrame]:
    """Fit and compute features on all payments and materialize the vectors, ignoring labels."""
    feature_model, features_df = PaymentFeatures().fit_transform(payments)
    vectors = feature_vectors(
        features_df, feature_model.feature_columns, ["transaction_id", *keep]
    )
    return feature_model, materialize(vectors)


def prepare_cards(
    cards: DataFrame, settings: TrainingSettings = DEFAULT_TRAINING
) -> tuple[CardFeatureModel, DataFrame]:
    """Fit and compute features on all card payments, holding out the latest for testing."""
    feature_model, split_df = run_concurrently(
        cards.sparkSession,
        partial(CardFeatures().fit, cards),
        partial(
            sampling.split_at_time,
            cards,
            "elapsed_seconds",
            "row_id",
            settings.test_share,
        ),
    )
    columns = ["row_id", "is_fraud", "split"]
    return feature_model, feature_vectors(
        feature_model.transform(split_df), feature_model.feature_columns, columns
    )


def train_payment_detector(
    payments: DataFrame,
    settings: TrainingSettings = DEFAULT_TRAINING,
    features: PaymentFeatures | None = None,
    keep: Sequence[str] = (),
) -> TrainingResult:
    """Train a payment detector. ``keep`` lists extra columns to retain in the result's ``rows``."""
    feature_model, dataset = prepare_payments(payments, settings, features, keep)
    return _fit(
        partial(PaymentDetector, feature_model),
        feature_model.feature_columns,
        dataset,
        settings,
        STRATIFIED,
    )


def train_card_detector(
    cards: DataFrame, settings: TrainingSettings = DEFAULT_TRAINING
) -> TrainingResult:
    """Train a card detector with contamination set to the observed fraud rate."""
    (feature_model, dataset), class_counts = run_concurrently(
        cards.sparkSession,
        partial(prepare_cards, cards, settings),
        partial(sampling.class_counts, cards),
    )
    fraud_rate = class_counts.get(1, 0) / max(sum(class_counts.values()), 1)
    settings = replace(settings, contamination=fraud_rate)
    return _fit(
        partial(CardDetector, feature_model),
        feature_model.feature_columns,
        dataset,
        settings,
        TEMPORAL,
    )


def train_payment_model(
    spark: SparkSession,
    source: Source,
    model_folder: str,
    settings: TrainingSettings = DEFAULT_TRAINING,
    features: PaymentFeatures | None = None,
) -> TrainingResult:
    """Train on labelled payments, then save the detector with a ``report`` subfolder."""
    training = train_payment_detector(read_payments(spark, source), settings, features)
    training.save(model_folder, f"{model_folder}/report")
    return training


def train_card_model(
    spark: SparkSession,
    source: Source,
    model_folder: str,
    settings: TrainingSettings = DEFAULT_TRAINING,
) -> TrainingResult:
    """Train on the earlier card payments, then save the detector with a ``report`` subfolder."""
    training = train_card_detector(read_cards(spark, source), settings)
    training.save(model_folder, f"{model_folder}/report")
    return training


def train_custom_model(
    spark: SparkSession,
    source: Source,
    model_folder: str,
    features: Sequence[str],
    label: str = "is_fraud",
    split_method: str = STRATIFIED,
    time_column: str | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING,
) -> TrainingResult:
    """Train on the given columns of any table, then save the detector with a ``report`` subfolder.

    No feature engineering or scaling is applied. Missing feature columns are skipped, and values
    that are not finite numbers become 0. A temporal split tests on the latest rows by
    ``time_column`` (numbers or timestamps). Only a stratified split is cross-validated.
    """
    if split_method not in SPLIT_METHODS:
        raise ValueError(
            f"The split is one of {', '.join(SPLIT_METHODS)}, not {split_method!r}"
        )
    if split_method == TEMPORAL and time_column is None:
        raise ValueError("A temporal split needs a time column")
    time_columns = [time_column] if split_method == TEMPORAL else []
    column_types = {
        **dict.fromkeys(time_columns),
        **dict.fromkeys(features, "DOUBLE"),
        label: "INT",
    }
    input_df = read_columns(
        spark, source, column_types, required=[label, *time_columns]
    )
    feature_columns = [name for name in features if name in input_df.columns]
    if not feature_columns:
        raise ValueError(f"The input has none of the features {', '.join(features)}")

    columns = ["row_id", f"{quoted(label)} AS is_fraud"]
    if split_method == TEMPORAL:
        timestamped_df = feature_vectors(
            input_df,
            feature_columns,
            [*columns, f"{_time_sort_expr(input_df, time_column)} AS moment"],
        )
        dataset = sampling.split_at_time(
            timestamped_df, "moment", "row_id", settings.test_share
        ).drop("moment")
    else:
        vectors = feature_vectors(input_df, feature_columns, columns)
        dataset = _assign_stratified_splits(
            vectors, "row_id", settings, keys_from=vectors
        ).drop("row_no")
    training = _fit(
        partial(TableDetector, GivenFeatures()),
        feature_columns,
        dataset,
        settings,
        split_method,
    )
    training.save(model_folder, f"{model_folder}/report")
    return training


def _time_sort_expr(df: DataFrame, column: str) -> str:
    """Return a chronological sort expression, parsing strings as numbers or else as timestamps."""
    column_expr = quoted(column)
    if dict(df.dtypes)[column] != "string":
        return column_expr
    epoch_micros = f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {parse_moment(column_expr)})"
    return f"coalesce({parse_number(column_expr, exponent=True)}, {epoch_micros})"


def _assign_stratified_splits(
    vectors: DataFrame, key: str, settings: TrainingSettings, keys_from: DataFrame
) -> DataFrame:
    shuffled = sampling.ShuffledClasses.of(
        vectors, [key], settings.seed, ["features"], keys_from
    )
    split_df = shuffled.with_split(settings.test_share)
    return (
        replace(shuffled, rows=split_df).with_folds(settings.folds)
        if settings.folds
        else split_df
    )


def _fit(
    detector_factory: Callable[[HybridModel], Detector],
    feature_columns: Sequence[str],
    dataset: DataFrame,
    settings: TrainingSettings,
    split_method: str,
) -> TrainingResult:
    examples = training_examples(dataset, settings)
    estimator = HybridForests(feature_columns, settings)
    if settings.oversample or "fold" not in dataset.columns:
        return TrainingResult(
            detector_factory(estimator.fit(examples)),
            dataset,
            examples,
            settings,
            split_method,
        )
    prepared_data = PreparedTrainingData.of(dataset, settings)
    forests = estimator.fit_arranged(examples, prepared_data.where("split = 'train'"))
    return TrainingResult(
        detector_factory(forests),
        dataset,
        examples,
        settings,
        split_method,
        prepared_data,
    )
