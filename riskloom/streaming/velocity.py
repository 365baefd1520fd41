"""Rolling amount statistics maintained across batches.

Spark's per-key streaming state would route all of a customer's rows through one task. Instead,
the state is a table of each customer's most recent payments. These are prepended to the new rows
and passed to the batch operator, which splits skewed customers across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.expressions import add_columns, alias_expressions
from riskloom.functions.numeric import nan_to_null
from riskloom.operators.skew import LookupTable
from riskloom.operators.velocity import WINDOW_SIZES, velocity_columns, with_velocity
from riskloom.runtime import run_concurrently, materialize
from riskloom.sources.folders import StoredTable
from riskloom.sources.logs import IdempotentLog
from riskloom.sources.stores import append_changes
from riskloom.streaming.deliveries import start_foreach_batch

_ORDER = ("batch_id", "txn_time", "arrival_no")
_STATE = """customer_id STRING, batch_id BIGINT, txn_time TIMESTAMP_NTZ, arrival_no BIGINT,
    amount DOUBLE, bucket INT"""

# The state is sorted by this bucket, so a small micro-batch can skip reading most of it.
_BUCKET = "pmod(hash(customer_id), 1024)"


def track_velocity(
    payments: DataFrame,
    folder: str,
    frame_sizes: Sequence[int] = WINDOW_SIZES,
    every: str | None = None,
) -> StreamingQuery:
    """Append rolling statistics to ``velocity`` for complete batches in ``batch_id`` order.

    Batches must arrive in that order, and earlier output is never revised. A payment older than
    one its customer made in an earlier batch is ordered within its own batch and flagged
    ``is_late``.
    """
    spark = payments.sparkSession
    results_log = IdempotentLog(spark, f"{folder}/velocity", "batch_id")
    state = StoredTable(spark, f"{folder}/recent_payments", _STATE)
    select_state = partial(_select_state_rows, recent=max(frame_sizes) - 1)

    def compute_velocity(new_payments: DataFrame) -> DataFrame:
        customers = new_payments.select("customer_id").distinct()
        buckets = new_payments.selectExpr(f"collect_set({_BUCKET})").first()[0]
        pruned_state = state.read().where(
            f"bucket IN ({', '.join(map(str, buckets or [-1]))})"
        )
        history = (
            pruned_state.drop("bucket")
            .join(customers, "customer_id", "semi")
            .distinct()
        )
        combined = new_payments.selectExpr("*", "true AS _new").unionByName(
            history, allowMissingColumns=True
        )
        velocity_df = compute_velocity_across_batches(
            materialize(combined), frame_sizes
        ).where("_new")
        stat_columns = velocity_columns(frame_sizes)
        return velocity_df.select(
            "arrival_no", "batch_id", "customer_id", *stat_columns, "is_late"
        )

    def compact_state(state_df: DataFrame) -> DataFrame:
        return select_state(state_df.distinct()).orderBy("bucket", "customer_id")

    def process_batch(batch_df: DataFrame) -> None:
        incoming = batch_df.selectExpr(
            "customer_id", *_ORDER, f"{nan_to_null('amount')} AS amount"
        )
        # Write the results before the state, so a batch never sees its own rows as history.
        results_log.append(incoming, compute_velocity)
        changes = add_columns(select_state(incoming), {"bucket": _BUCKET})
        append_changes(state, changes.sortWithinPartitions("bucket"), compact_state)

    return start_foreach_batch(payments, process_batch, folder, every)


def compute_velocity_across_batches(
    payments: DataFrame, frame_sizes: Sequence[int] = WINDOW_SIZES
) -> DataFrame:
    """Add the rolling statistics, computed in delivery order, and the ``is_late`` flag."""
    keys = ["customer_id", "batch_id"]
    prior_batches_window = """PARTITION BY customer_id ORDER BY batch_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    late_batches = (
        payments.where("customer_id IS NOT NULL")
        .groupBy(*keys)
        .agg(
            *alias_expressions({"earliest": "min(txn_time)", "latest": "max(txn_time)"})
        )
        .selectExpr(
            *keys,
            "earliest",
            f"max(latest) OVER ({prior_batches_window}) AS _latest_before",
        )
        .where("earliest < _latest_before")
        .drop("earliest")
    )
    velocity_df, late_batch_lookup = run_concurrently(
        payments.sparkSession,
        partial(with_velocity, payments, _ORDER, frame_sizes),
        partial(LookupTable.build, late_batches),
    )
    joined = late_batch_lookup.attach(velocity_df, keys, keys_from=payments)
    is_late = "coalesce(txn_time < _latest_before, false)"
    return add_columns(joined, {"is_late": is_late}).drop("_latest_before")


def _select_state_rows(payments: DataFrame, recent: int) -> DataFrame:
    """Return each customer's last ``recent`` rows, plus the row with the latest ``txn_time``.

    Spark also applies these rank limits before the shuffle, so skewed customers are pruned early.
    """
    with_customer = payments.where("customer_id IS NOT NULL")

    def select_top_n(order_by: str, limit: int) -> DataFrame:
        rank = {
            "_rank": f"row_number() OVER (PARTITION BY customer_id ORDER BY {order_by})"
        }
        return add_columns(with_customer, rank).where(f"_rank <= {limit}").drop("_rank")

    newest_first = ", ".join(f"{name} DESC NULLS FIRST" for name in _ORDER)
    latest = select_top_n("txn_time DESC NULLS LAST, arrival_no", 1)
    return select_top_n(newest_first, recent).union(latest)
