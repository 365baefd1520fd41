"""Queries that blend, summarise, store and evaluate logged model outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import evaluation, profiles, scores
from riskloom.operators.evaluation import Thresholds
from riskloom.operators.ordering import build_range_predicates
from riskloom.plans.backtesting import COMPARISON_COLUMNS
from riskloom.runtime import new_output_path
from riskloom.sources.exports import export_scores
from riskloom.sources.logs import IdempotentLog
from riskloom.sources.schemas import load_table


def load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load model outputs and add the per-batch anomaly score, hybrid score and risk level."""
    return scores.blend_scores(_outputs(spark, data_dir), ["batch_id"])


def blend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud probability, anomaly score, hybrid score and risk level of each output."""
    columns = ("output_no", "transaction_id", *scores.SCORE_COLUMNS, "risk_level")
    return load_scores(spark, data_dir).select(*columns)


def risk_levels_by_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and alerts per risk level under each stored policy."""
    policies = load_table(spark, data_dir, "risk_policies")
    return scores.count_risk_levels_by_policy(load_scores(spark, data_dir), policies)


def score_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total row count, mean and maximum score, and row count per risk level."""
    return scores.score_statistics(load_scores(spark, data_dir))


def top_scored(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the highest-scoring payments with their top contributing factors."""
    return scores.top_scored(load_scores(spark, data_dir), "output_no", count)


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of the hybrid score, overall and per class."""
    series_expr = f"explode(array('all', {evaluation.class_name()})) AS series"
    series_df = load_scores(spark, data_dir).selectExpr(series_expr, "hybrid_score")
    return profiles.histogram(
        series_df.where("series IS NOT NULL"), "hybrid_score", ["series"]
    )


def export_scores_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export score records as JSON Lines and return the records read back from the export."""
    records = load_scores(spark, data_dir).select(
        "output_no", *scores.SCORE_RECORD_COLUMNS
    )
    return export_scores(records, output or new_output_path(spark, "score-export"))


def append_score_history(
    spark: SparkSession, data_dir: str, appends: int = 2, output: str | None = None
) -> DataFrame:
    """Append new batches to the score history and return cumulative statistics per batch.

    The write is split into several ``appends``, so an interruption loses at most one of them.
    """
    records = load_scores(spark, data_dir).select(
        "batch_id", "output_no", *scores.SCORE_RECORD_COLUMNS
    )
    history = IdempotentLog(
        spark, output or new_output_path(spark, "score-history"), "batch_id"
    )
    for batch_filter in build_range_predicates(
        _outputs(spark, data_dir), "batch_id", appends
    ):
        history.append(records.where(batch_filter))
    return scores.cumulative_batch_statistics(history.read())


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier's row counts by true and predicted label."""
    return evaluation.confusion_matrix(_outputs(spark, data_dir))


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier's precision, recall, F1 and support per class, with their averages."""
    return evaluation.class_report(_outputs(spark, data_dir))


def classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return classifier accuracy, precision, recall, F1, exact ROC AUC and average precision."""
    return Thresholds.of(_outputs(spark, data_dir), "fraud_probability").metrics()


def ranking_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the classifier's ROC AUC and average precision without a sort."""
    return evaluation.approximate_ranking_metrics(_outputs(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on the classifier's ROC curve."""
    return Thresholds.of(_outputs(spark, data_dir), "fraud_probability").roc_curve()


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on the classifier's precision-recall curve."""
    return Thresholds.of(_outputs(spark, data_dir), "fraud_probability").pr_curve()


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hybrid score threshold that maximises F1."""
    return (
        Thresholds.of(load_scores(spark, data_dir), "hybrid_score")
        .summary()
        .select("best.*")
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the supervised, anomaly and hybrid scores on the same labelled rows."""
    return evaluation.compare_models(load_scores(spark, data_dir)).select(
        *COMPARISON_COLUMNS
    )


def blend_weight_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranking metrics across a range of blend weights for the two models."""
    return evaluation.blend_weight_sweep(load_scores(spark, data_dir))


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert volume, precision and recall across a range of alert thresholds."""
    return evaluation.alert_threshold_sweep(load_scores(spark, data_dir))


def _outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "model_outputs")
