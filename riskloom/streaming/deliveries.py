"""Stream from a landing folder and backfill stored tables through streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riskloom.operators.ordering import build_range_predicates
from riskloom.runtime import scratch_scope
from riskloom.storage import HadoopPath

StartJob = Callable[[DataFrame], StreamingQuery]


def write_delivery(df: DataFrame, landing_dir: str) -> None:
    """Write rows to the landing folder atomically, so a stream sees all of them or none.

    The files are staged in a hidden directory that is then renamed. On storage without atomic
    directory renames, write while the job is stopped, as :func:`backfill` does.
    """
    name = f"delivery-{uuid.uuid4().hex}"
    df.write.parquet(f"{landing_dir}/_{name}")
    HadoopPath(df.sparkSession, f"{landing_dir}/_{name}").move_to(
        f"{landing_dir}/{name}"
    )


def read_deliveries(
    spark: SparkSession, landing_dir: str, schema: StructType | str
) -> DataFrame:
    """Stream the landing folder. Each trigger reads all new deliveries, so none is split."""
    return spark.readStream.schema(schema).parquet(f"{landing_dir}/delivery-*")


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], object],
    folder: str,
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` on each micro-batch.

    Spark replays a micro-batch if the query stopped before committing it, so ``process_batch``
    must be idempotent. ``every`` is the trigger interval, such as ``"10 seconds"``; without one
    the query processes the available data and stops. Each micro-batch cleans up its own
    intermediate results.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(
            scratch_scope()(lambda batch_df, _: process_batch(batch_df))
        )
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def backfill(
    df: DataFrame,
    position_expr: str,
    landing_dir: str,
    start_job: StartJob,
    deliveries: int = 2,
) -> None:
    """Run a streaming job over a stored table in consecutive ranges of ``position_expr``.

    ``position_expr`` is an integer expression, and rows that share a value arrive together. The
    job is resumed for each delivery, so more deliveries mean smaller micro-batches.
    """
    spark = df.sparkSession

    def process_available() -> None:
        start_job(read_deliveries(spark, landing_dir, df.schema)).awaitTermination()

    # A delivery left by an interrupted backfill must not share a micro-batch with its duplicate.
    if HadoopPath(spark, f"{landing_dir}/delivery-*").matches():
        process_available()
    for predicate in build_range_predicates(df, position_expr, deliveries):
        write_delivery(df.where(predicate), landing_dir)
        process_available()
