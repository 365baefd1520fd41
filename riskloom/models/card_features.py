"""Features for anonymised card payments: component columns plus scaled amount and time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import require_columns
from riskloom.functions.expressions import add_columns
from riskloom.functions.numeric import log_amount
from riskloom.models.stages import BaseEstimator
from riskloom.operators.scaling import Scaler, fit_scalers
from riskloom.sources.folders import read_settings, write_settings
from riskloom.sources.schemas import CARD_COMPONENTS, REQUIRED_CARD_COLUMNS

DERIVED_CARD_FEATURES = ("amount_scaled", "time_scaled", "amount_log", "time_hour")


class CardFeatures(BaseEstimator):
    """Fits the amount and time scalers and records which component columns are present."""

    def _fit(self, dataset: DataFrame) -> CardFeatureModel:
        require_columns(dataset.columns, REQUIRED_CARD_COLUMNS, "The card table")
        components = [name for name in CARD_COMPONENTS if name in dataset.columns]
        return CardFeatureModel(
            components, fit_scalers(dataset, ["amount", "elapsed_seconds"])
        )


class CardFeatureModel(Model):
    """Adds the four derived features. Each is computed row by row and propagates nulls."""

    def __init__(
        self, components: Sequence[str], scalers: Mapping[str, Scaler]
    ) -> None:
        super().__init__()
        self.components = list(components)
        self.scalers = dict(scalers)

    @property
    def feature_columns(self) -> list[str]:
        return [*self.components, *DERIVED_CARD_FEATURES]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return add_columns(
            dataset,
            {
                "amount_scaled": self.scalers["amount"].scaled("amount"),
                "time_scaled": self.scalers["elapsed_seconds"].scaled(
                    "elapsed_seconds"
                ),
                "amount_log": log_amount("amount"),
                "time_hour": "pmod(elapsed_seconds / 3600, 24)",
            },
        )

    def save(self, spark: SparkSession, path: str) -> None:
        scalers = {column: asdict(scaler) for column, scaler in self.scalers.items()}
        settings = {"components": self.components, "scalers": scalers}
        write_settings(spark, f"{path}/card_features.json", settings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CardFeatureModel:
        settings = read_settings(spark, f"{path}/card_features.json")
        scalers = {
            column: Scaler(**params) for column, params in settings["scalers"].items()
        }
        return cls(settings["components"], scalers)
