"""Build diagnostic chart data as tables that any plotting tool can use.

Every table has the columns ``series``, ``point_no`` (zero-based per series), ``x`` and ``y``.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.expressions import text
from riskloom.models.hybrid import TOP_FEATURES, rank_features, training_examples
from riskloom.models.random_forest import RandomForest
from riskloom.models.training_settings import DEFAULT_TRAINING, TrainingSettings
from riskloom.operators import profiles
from riskloom.operators.cleaning import conform_inputs
from riskloom.operators.evaluation import Thresholds, class_name, confusion_matrix
from riskloom.operators.scores import blend_scores
from riskloom.plans.training import (
    TrainingResult,
    train_payment_detector,
    prepare_cards,
)
from riskloom.runtime import run_concurrently, materialize_wide, scratch_scope
from riskloom.sources.folders import StoredTable, publish
from riskloom.sources.readers import Source, read_cards, read_payments

_POINTS_SCHEMA = "series STRING, point_no BIGINT, x DOUBLE, y DOUBLE"


@scratch_scope()
def diagnose_payments(
    spark: SparkSession,
    source: Source,
    output: str,
    settings: TrainingSettings = DEFAULT_TRAINING,
) -> DataFrame:
    """Train on labelled payments, write one table per chart, and return all chart points."""
    payments = read_payments(spark, source)
    if "is_fraud" not in payments.columns:
        warnings.warn(
            "The input has no is_fraud column, so no charts are written", stacklevel=2
        )
        return spark.createDataFrame([], f"chart STRING, {_POINTS_SCHEMA}")
    training = train_payment_detector(payments, settings)
    scores = blend_scores(training.detector.forests.outputs(training.rows))
    return publish_charts(
        spark, output, build_payment_charts(payments, training, scores)
    )


@scratch_scope()
def diagnose_cards(
    spark: SparkSession,
    source: Source,
    output: str,
    settings: TrainingSettings = DEFAULT_TRAINING,
) -> DataFrame:
    """Train on card payments, write one table per chart, and return all chart points."""
    feature_model, dataset = prepare_cards(read_cards(spark, source), settings)
    forest = RandomForest(settings).fit(training_examples(dataset, settings))
    scores = materialize_wide(forest.transform(dataset).drop("features"))
    importances = rank_features(
        spark, feature_model.feature_columns, forest, TOP_FEATURES
    )
    return publish_charts(
        spark, output, _build_model_charts(importances, scores, "fraud_probability")
    )


def build_payment_charts(
    payments: DataFrame, training: TrainingResult, scores: DataFrame
) -> dict[str, DataFrame]:
    """Build charts of fraud by time and amount, and of model performance on ``scores``."""
    imputed_df = training.detector.features.amounts.fill(conform_inputs(payments))
    hourly_counts = profiles.hourly_class_counts(imputed_df).selectExpr(
        "hour_of_day", "posexplode(array(legitimate, frauds)) AS (is_fraud, payments)"
    )
    weekday_rates = profiles.weekday_fraud_rate(imputed_df)
    return {
        "hourly": _select_chart_points(
            hourly_counts, class_name(), "hour_of_day", "hour_of_day", "payments"
        ),
        "weekday": _select_chart_points(
            weekday_rates, "'all'", "day_of_week", "day_of_week", "fraud_rate"
        ),
        "amount": _build_density_points(imputed_df, "amount"),
        **_build_model_charts(
            training.importances(TOP_FEATURES), scores, "hybrid_score"
        ),
    }


def publish_charts(
    spark: SparkSession, folder: str, charts: Mapping[str, DataFrame]
) -> DataFrame:
    """Write the chart tables and return their union, with each chart's name in ``chart``."""
    publish(spark, folder, charts)
    stored_charts = {
        name: StoredTable(spark, f"{folder}/{name}", _POINTS_SCHEMA).read()
        for name in charts
    }
    chart_dfs = (
        points.selectExpr(f"{text(name)} AS chart", "*")
        for name, points in stored_charts.items()
    )
    return reduce(DataFrame.union, chart_dfs)


def _build_model_charts(
    importances: DataFrame, scores: DataFrame, score_column: str
) -> dict[str, DataFrame]:
    thresholds, densities = run_concurrently(
        scores.sparkSession,
        partial(Thresholds.of, scores, "fraud_probability"),
        partial(_build_density_points, scores, score_column),
    )
    roc = thresholds.roc_curve()
    confusion_df = confusion_matrix(scores.where("split = 'test'"))
    true_class = class_name("true_label")
    return {
        "score": densities,
        "confusion": _select_chart_points(
            confusion_df, true_class, "predicted_label", "predicted_label", "row_count"
        ),
        "roc": _select_chart_points(
            roc, "'all'", "point_no", "false_positive_rate", "true_positive_rate"
        ),
        "importance": _select_chart_points(
            importances, "feature", "0", "rank_no", "importance"
        ),
    }


def _build_density_points(rows: DataFrame, value: str) -> DataFrame:
    bins = profiles.histogram(rows, value, ["is_fraud"])
    return _select_chart_points(bins, class_name(), "bin_no", "bin_low", "density")


def _select_chart_points(
    rows: DataFrame, series: str, point_no: str, x: str, y: str
) -> DataFrame:
    return rows.selectExpr(
        f"{series} AS series",
        f"bigint({point_no}) point_no",
        f"double({x}) x",
        f"double({y}) y",
    )
