"""Update an alert store from streams of scores and analyst feedback."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.risk import DEFAULT_POLICY, RiskPolicy
from riskloom.operators.scores import blend_scores
from riskloom.sources.stores import AlertStore
from riskloom.streaming.deliveries import start_foreach_batch


def raise_alerts(
    outputs: DataFrame,
    store: AlertStore,
    folder: str,
    policy: RiskPolicy = DEFAULT_POLICY,
    every: str | None = None,
) -> StreamingQuery:
    """Blend complete batches of model outputs and append their alerts, numbered without gaps."""

    def process_batch(batch_df: DataFrame) -> None:
        store.raise_alerts(
            blend_scores(batch_df, ["batch_id"], policy), "output_no", policy
        )

    return start_foreach_batch(outputs, process_batch, folder, every)


def merge_feedback(
    feedback: DataFrame, store: AlertStore, folder: str, every: str | None = None
) -> StreamingQuery:
    """Merge updates into the store. Late, duplicate and out-of-order ones yield the same state."""
    return start_foreach_batch(feedback, store.merge_feedback, folder, every)
