"""Base class for the library's ``pyspark.ml`` estimators, and a no-op feature stage."""

from __future__ import annotations

from typing import Any, NoReturn

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import NotFittedError


class BaseEstimator(Estimator):
    """Holds configuration only. Use the model returned by ``fit`` to transform, score or save."""

    def _refuse(self, *_: Any, **__: Any) -> NoReturn:
        raise NotFittedError(
            f"{type(self).__name__} is not fitted; use what fit() returns"
        )

    transform = score = save = _refuse


class GivenFeatures(Model):
    """Stateless feature stage that passes its input columns through unchanged."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset

    def save(self, spark: SparkSession, path: str) -> None:
        """Do nothing, as there is no state to save."""

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> GivenFeatures:
        return cls()
