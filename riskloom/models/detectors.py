"""Detectors that combine a fitted feature model with the forests to score raw rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import NotFittedError
from riskloom.functions.risk import DEFAULT_POLICY, RiskPolicy
from riskloom.models.card_features import CardFeatureModel
from riskloom.models.hybrid import HybridModel
from riskloom.models.payment_features import RULE_FEATURES, PaymentFeatureModel
from riskloom.models.stages import GivenFeatures
from riskloom.operators import scores
from riskloom.operators.scaling import feature_vectors
from riskloom.operators.signals import with_contributing_factors
from riskloom.runtime import run_concurrently, materialize
from riskloom.sources.folders import (
    get_latest_committed_path,
    new_write,
    read_settings,
    write_settings,
)

# Key and label columns passed through to the output when present in the input.
_PASSTHROUGH_COLUMNS = (
    "file_name",
    "line_no",
    "row_id",
    "request_id",
    "arrival_no",
    "batch_id",
    "is_fraud",
)

FeatureModel = PaymentFeatureModel | CardFeatureModel | GivenFeatures


@dataclass(frozen=True)
class Detector:
    """Base class for detectors, providing model validation and persistence."""

    feature_model: ClassVar[type[FeatureModel]]

    features: FeatureModel
    forests: HybridModel

    def __post_init__(self) -> None:
        if not isinstance(self.features, self.feature_model):
            raise NotFittedError(
                f"The features must be a fitted {self.feature_model.__name__}"
            )
        if not isinstance(self.forests, HybridModel):
            raise NotFittedError("The forests must be a fitted HybridModel")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save a new version to ``folder``. It is not visible to ``load`` until committed."""
        with new_write(spark, folder) as path:
            run_concurrently(
                spark,
                partial(self.features.save, spark, f"{path}/features"),
                partial(self.forests.save, spark, f"{path}/forests"),
            )
            write_settings(
                spark, f"{path}/detector.json", {"kind": type(self).__name__}
            )

    @staticmethod
    def kind_in(spark: SparkSession, folder: str) -> type[Detector]:
        """Return the class of the latest detector saved in ``folder``."""
        class_name = read_settings(
            spark, f"{get_latest_committed_path(spark, folder)}/detector.json"
        )["kind"]
        return next(
            detector_cls
            for detector_cls in _DETECTOR_TYPES
            if detector_cls.__name__ == class_name
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the latest version using only ``folder``. Raises if any component is missing."""
        if (detector_cls := cls.kind_in(spark, folder)) is not cls:
            raise ValueError(
                f"{folder} holds a {detector_cls.__name__}, not a {cls.__name__}"
            )
        path = get_latest_committed_path(spark, folder)
        models = run_concurrently(
            spark,
            partial(cls.feature_model.load, spark, f"{path}/features"),
            partial(HybridModel.load, spark, f"{path}/forests"),
        )
        return cls(*models)

    def _vectors(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        return feature_vectors(df, self.forests.feature_columns, passthrough_cols)


class PaymentDetector(Detector):
    """Scores payments and reports the contributing factors."""

    feature_model = PaymentFeatureModel

    def score(
        self,
        payments: DataFrame,
        by: Sequence[str] = (),
        policy: RiskPolicy = DEFAULT_POLICY,
    ) -> DataFrame:
        """Return one score record per payment. Rows form one batch unless grouped with ``by``."""
        passthrough_cols = _get_passthrough_columns(payments, by)
        predictions = materialize(
            self._outputs(
                self.features.transform_batches(payments, by), passthrough_cols
            )
        )
        return scores.blend_scores(predictions, by, policy).select(
            *passthrough_cols, *scores.SCORE_RECORD_COLUMNS
        )

    def score_alone(
        self, payments: DataFrame, policy: RiskPolicy = DEFAULT_POLICY
    ) -> DataFrame:
        """Score each payment independently, as a single-row batch.

        A single row is always the most anomalous in its batch, so the anomaly score is normalised
        against the range observed in training instead.
        """
        passthrough_cols = _get_passthrough_columns(payments)
        predictions = self._outputs(
            self.features.transform_alone(payments), passthrough_cols
        )
        scaled_df = scores.with_fixed_anomaly_score(
            predictions, *self.forests.trained_range()
        )
        return scores.with_risk(scaled_df, policy).select(
            *passthrough_cols, *scores.SCORE_RECORD_COLUMNS
        )

    def _outputs(
        self, features_df: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        vectors = self._vectors(
            features_df, *passthrough_cols, "transaction_id", *RULE_FEATURES
        )
        predictions = with_contributing_factors(self.forests.transform(vectors))
        return predictions.drop("features", *RULE_FEATURES)


class TableDetector(Detector):
    """Scores any table using the feature columns from training. Missing columns default to 0."""

    feature_model = GivenFeatures

    def score(
        self, df: DataFrame, by: Sequence[str] = (), policy: RiskPolicy = DEFAULT_POLICY
    ) -> DataFrame:
        """Return the three scores and risk level. Rows form one batch unless grouped with ``by``."""
        passthrough_cols = _get_passthrough_columns(df, by)
        predictions = self.forests.outputs(
            self._vectors(self.features.transform(df), *passthrough_cols)
        )
        return scores.blend_scores(predictions, by, policy).select(
            *passthrough_cols, *scores.SCORE_COLUMNS, "risk_level"
        )


class CardDetector(TableDetector):
    """Scores anonymised card payments, which have no interpretable contributing factors."""

    feature_model = CardFeatureModel


_DETECTOR_TYPES = (PaymentDetector, CardDetector, TableDetector)


def _get_passthrough_columns(df: DataFrame, by: Sequence[str] = ()) -> list[str]:
    return [
        name
        for name in dict.fromkeys([*_PASSTHROUGH_COLUMNS, *by])
        if name in df.columns
    ]
