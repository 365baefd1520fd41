"""Score payments and raise alerts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit

from riskloom.functions.expressions import quoted
from riskloom.functions.risk import DEFAULT_POLICY, RiskPolicy
from riskloom.models.detectors import CardDetector, PaymentDetector, TableDetector
from riskloom.models.payment_features import RULE_FEATURES
from riskloom.models.training_settings import DEFAULT_TRAINING, TrainingSettings
from riskloom.operators import alerts
from riskloom.operators.sampling import seeded_sample
from riskloom.operators.scores import (
    SCORE_RECORD_COLUMNS,
    blend_scores,
    score_statistics,
    top_scored,
)
from riskloom.operators.signals import with_contributing_factors
from riskloom.plans.alerting import alert_report
from riskloom.plans.diagnostics import build_payment_charts
from riskloom.plans.training import train_payment_detector
from riskloom.runtime import run_concurrently, materialize, scratch_scope
from riskloom.sources import uploads
from riskloom.sources.folders import publish, read_published
from riskloom.sources.readers import (
    Source,
    read_raw_source,
    read_cards,
    read_columns,
    read_payments,
)
from riskloom.sources.stores import AlertStore, ScoreHistory

SPOT_CHECK_ROWS = 20


@scratch_scope()
def score_and_alert(
    spark: SparkSession,
    source: Source,
    model_folder: str,
    output: str,
    policy: RiskPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Score payments as one batch with a saved detector, and raise alerts in arrival order.

    Writes ``scores``, ``alerts``, ``score_statistics`` and the alert report. Returns the score
    records, with an ``alert_id`` where an alert was raised.
    """
    detector, payments = run_concurrently(
        spark,
        partial(PaymentDetector.load, spark, model_folder),
        partial(read_payments, spark, source, in_arrival_order=True),
    )
    scores = alerts.with_alert_ids(
        detector.score(payments, policy=policy), ["arrival_no"], policy
    )
    return _publish_detection_results(scores, output)


@scratch_scope()
def score_into_store(
    spark: SparkSession,
    source: Source,
    model_folder: str,
    store_folder: str,
    policy: RiskPolicy = DEFAULT_POLICY,
    feedback: DataFrame | None = None,
) -> DataFrame:
    """Score whole batches into a persistent history and alert store, and merge any ``feedback``.

    Alert numbering continues across runs. Batches already stored are skipped, so an interrupted
    run is safe to retry. Input without ``batch_id`` is one batch, identified by a content hash.

    The folder holds the :class:`AlertStore`, the ``history``, and a cumulative ``report`` on both.
    Returns all stored score records, each with the ID, status and notes of its alert.
    """
    detector, payments = run_concurrently(
        spark,
        partial(PaymentDetector.load, spark, model_folder),
        partial(read_payments, spark, source, in_arrival_order=True),
    )
    if "batch_id" not in payments.columns:
        hash_expr = f"bit_xor(xxhash64({', '.join(map(quoted, payments.columns))}))"
        batch_id = payments.selectExpr(hash_expr).first()[0]
        payments = payments.withColumn("batch_id", lit(batch_id).cast("bigint"))

    history = ScoreHistory(spark, f"{store_folder}/history")
    store = AlertStore(spark, store_folder)
    history.add(payments, partial(detector.score, by=["batch_id"], policy=policy))
    # Raise alerts from the stored scores so a retry can recover from a failure at this point.
    store.raise_alerts(history.log.records_of(payments), "arrival_no", policy)
    if feedback is not None:
        store.merge_feedback(feedback)
    report = {"score_statistics": history.statistics(), **alert_report(store.current())}
    publish(spark, f"{store_folder}/report", report)
    return store.beside(history.log.read(), "arrival_no")


@scratch_scope()
def score_feed(
    spark: SparkSession,
    source: Source,
    model_folder: str,
    output: str,
    policy: RiskPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Score each payment CSV file as its own batch, allowing any column to be missing.

    Missing IDs are generated from the row's position in its file, and alerts are numbered by file
    name and line. Writes the outputs of :func:`score_and_alert`, ``rejected_lines``, and the
    files without a header as ``refused_files``.
    """
    detector = PaymentDetector.load(spark, model_folder)
    lines = read_raw_source(spark, source)
    if not uploads.is_lines_table(lines):
        raise ValueError("A feed consists of CSV files, or of their table of lines")
    ingested = uploads.ingest_feed(lines)
    payments = materialize(
        ingested.rows.drop("is_fraud").withColumn("arrival_no", col("line_no"))
    )
    scores = detector.score(payments, ["file_name"], policy).drop("arrival_no")
    scores_with_alert_ids = alerts.with_alert_ids(
        scores, ["file_name", "line_no"], policy
    )
    return _publish_detection_results(scores_with_alert_ids, output, ingested)


@scratch_scope()
def score_cards(
    spark: SparkSession,
    source: Source,
    model_folder: str,
    output: str,
    policy: RiskPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Score labelled or unlabelled card payments with a saved card detector.

    Each table or CSV file is scored as one batch. Writes ``scores`` and ``score_statistics``, plus
    ``rejected_lines`` and ``refused_files`` for CSV input. Returns the scores.
    """
    detector = CardDetector.load(spark, model_folder)
    raw_df = read_raw_source(spark, source)
    if not uploads.is_lines_table(raw_df):
        cards = read_cards(spark, raw_df, labelled=False)
        return _publish_detection_results(detector.score(cards, policy=policy), output)
    ingested = uploads.ingest_cards(raw_df, labelled=False)
    return _publish_detection_results(
        detector.score(ingested.rows, ["file_name"], policy), output, ingested
    )


@scratch_scope()
def score_table(
    spark: SparkSession,
    source: Source,
    model_folder: str,
    output: str,
    policy: RiskPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Score any table as one batch with a model trained on custom feature columns.

    Writes ``scores`` and ``score_statistics``, and returns the scores.
    """
    detector = TableDetector.load(spark, model_folder)
    input_df = read_columns(
        spark, source, dict.fromkeys(detector.forests.feature_columns, "DOUBLE")
    )
    return _publish_detection_results(detector.score(input_df, policy=policy), output)


@scratch_scope()
def detect_end_to_end(
    spark: SparkSession,
    source: Source,
    output: str,
    settings: TrainingSettings = DEFAULT_TRAINING,
    policy: RiskPolicy = DEFAULT_POLICY,
    charts: bool = False,
) -> DataFrame:
    """Train on labelled payments, then score all of them and raise alerts in chronological order.

    Writes the outputs of :func:`score_and_alert`, plus the ``model``, the training
    ``report``, a ``spot_check`` of a few sampled payments and, optionally, the ``charts``.
    """
    payments = read_payments(spark, source)
    # Training and scoring use the same table, so the training features can be reused.
    training = train_payment_detector(
        payments, settings, keep=["txn_time", *RULE_FEATURES]
    )

    def score_all_payments() -> DataFrame:
        blended_scores = blend_scores(
            training.detector.forests.outputs(training.rows), policy=policy
        )
        if charts:
            publish(
                spark,
                f"{output}/charts",
                build_payment_charts(payments, training, blended_scores),
            )
        order_by = [asc_nulls_last("txn_time"), "transaction_id", "row_id"]
        scores = alerts.with_alert_ids(
            with_contributing_factors(blended_scores), order_by, policy
        ).select("transaction_id", "is_fraud", *SCORE_RECORD_COLUMNS[1:], "alert_id")
        return _publish_detection_results(scores, output)

    def run_spot_check() -> None:
        sample = seeded_sample(
            payments, SPOT_CHECK_ROWS, ["transaction_id"], settings.seed
        )
        scores = training.detector.score(materialize(sample), policy=policy)
        tables = {
            "top_scored": top_scored(scores, "transaction_id"),
            "score_statistics": score_statistics(scores),
        }
        publish(spark, f"{output}/spot_check", tables)

    save_artifacts = partial(training.save, f"{output}/model", f"{output}/report")
    return run_concurrently(spark, score_all_payments, run_spot_check, save_artifacts)[
        0
    ]


def _publish_detection_results(
    scores: DataFrame, output: str, ingested: uploads.IngestResult | None = None
) -> DataFrame:
    """Write the scores and related tables, and return the scores read back from storage."""
    tables = {"scores": scores, "score_statistics": score_statistics(scores)}
    if "alert_id" in scores.columns:
        new_alerts = alerts.create_alerts(scores, alerts.utc_now())
        tables |= {"alerts": new_alerts, **alert_report(new_alerts)}
    if ingested:
        tables |= {
            "rejected_lines": ingested.rejected_lines,
            "refused_files": ingested.refused_files,
        }
    publish(scores.sparkSession, output, tables)
    return read_published(scores.sparkSession, output, "scores")
