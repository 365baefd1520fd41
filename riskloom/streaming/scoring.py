"""Score streaming payments, individually or in batches, and track score statistics."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.risk import DEFAULT_POLICY, RiskPolicy
from riskloom.models.detectors import PaymentDetector
from riskloom.models.payment_features import PaymentFeatureModel
from riskloom.operators import scores
from riskloom.operators.signals import with_contributing_factors
from riskloom.runtime import run_concurrently, materialize
from riskloom.sources.folders import publish
from riskloom.sources.logs import IdempotentLog
from riskloom.sources.requests import (
    filter_invalid_requests,
    requests_to_payments,
    parse_requests,
)
from riskloom.sources.stores import ScoreHistory
from riskloom.streaming.deliveries import start_foreach_batch


def score_requests(
    requests: DataFrame,
    model_folder: str,
    folder: str,
    policy: RiskPolicy = DEFAULT_POLICY,
    every: str | None = None,
) -> StreamingQuery:
    """Score JSON requests independently into ``scores``; invalid ones go to ``quarantine``."""
    detector = PaymentDetector.load(requests.sparkSession, model_folder)
    score = partial(detector.score_alone, policy=policy)
    return _start_request_stream(requests, score, folder, "scores", every)


def explain_requests(
    requests: DataFrame,
    profile: PaymentFeatureModel,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Write contributing factors to ``factors``; invalid requests go to ``quarantine``."""

    def explain(payments: DataFrame) -> DataFrame:
        explained = with_contributing_factors(profile.transform_alone(payments))
        return explained.select("request_id", "transaction_id", "contributing_factors")

    return _start_request_stream(requests, explain, folder, "factors", every)


def score_batches(
    payments: DataFrame,
    model_folder: str,
    folder: str,
    policy: RiskPolicy = DEFAULT_POLICY,
    every: str | None = None,
) -> StreamingQuery:
    """Score complete batches, each ``batch_id`` independently, and append them to ``scores``."""
    spark = payments.sparkSession
    score = partial(
        PaymentDetector.load(spark, model_folder).score, by=["batch_id"], policy=policy
    )
    history = ScoreHistory(spark, f"{folder}/scores")
    return start_foreach_batch(
        payments, partial(history.add, score=score), folder, every
    )


def track_statistics(
    outputs: DataFrame,
    folder: str,
    policy: RiskPolicy = DEFAULT_POLICY,
    every: str | None = None,
) -> StreamingQuery:
    """Publish ``statistics`` over all complete batches of model outputs read so far.

    Each batch's totals are logged and added to the running totals atomically, so a replayed batch
    is not double-counted and no trigger rereads earlier batches.
    """
    spark = outputs.sparkSession
    totals_log = IdempotentLog(spark, f"{folder}/batch_totals", "batch_id")

    def compute_batch_totals(df: DataFrame) -> DataFrame:
        return scores.score_totals(
            scores.blend_scores(df, ["batch_id"], policy), ["batch_id"]
        )

    def process_batch(batch_df: DataFrame) -> None:
        totals_log.append(batch_df, compute_batch_totals, scores.running_totals)
        publish(
            spark,
            folder,
            {"statistics": scores.totals_to_statistics(spark, totals_log.totals())},
        )

    return start_foreach_batch(outputs, process_batch, folder, every)


def _start_request_stream(
    requests: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    folder: str,
    output_name: str,
    every: str | None,
) -> StreamingQuery:
    # Duplicates can arrive arbitrarily late, so no watermark could bound the deduplication state.
    # The logs' ledgers already list the processed requests and serve as that state.
    spark = requests.sparkSession
    results_log = IdempotentLog(
        spark, f"{folder}/{output_name}", "request_id", strict=False
    )
    quarantine_log = IdempotentLog(
        spark, f"{folder}/quarantine", "request_id", strict=False
    )

    def process_batch(batch_df: DataFrame) -> None:
        parsed = materialize(parse_requests(batch_df))
        run_concurrently(
            batch_df.sparkSession,
            partial(results_log.append, requests_to_payments(parsed), transform),
            partial(quarantine_log.append, filter_invalid_requests(parsed)),
        )

    return start_foreach_batch(requests, process_batch, folder, every)
