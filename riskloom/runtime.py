"""Spark session setup, checkpointing, scratch storage and concurrent actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from riskloom.storage import HadoopPath

SHARED_FOLDER_KEY = "spark.checkpoint.dir"
_FREE_SHUFFLES_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_METHOD_BYTES_KEY = "spark.sql.codegen.hugeMethodLimit"
_METHOD_BYTES = 5_000

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_setup_lock = threading.RLock()

# Per-session reference count of running jobs that rely on the codegen method size limit.
_wide_jobs: Counter[SparkSession] = Counter()

# Paths of intermediate results created in the innermost scratch scope, or None outside a scope.
_scratch_locations: ContextVar[list[HadoopPath] | None] = ContextVar(
    "scratch", default=None
)


def build_session(
    app_name: str = "riskloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The library also works with any caller-provided session."""
    options = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


@cache
def _local_scratch_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="riskloom-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder every executor can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session falls back on a temporary folder, which lasts as long as the
    process.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_KEY} to a folder that all executors can reach"
        )
    with _setup_lock:
        return Path(_local_scratch_dir().name).as_uri()


def new_output_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory for one run's outputs."""
    return f"{get_shared_folder(spark)}/riskloom/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete intermediate results when the ``with`` block or decorated function exits.

    Only intermediate results created in this scope are deleted, never outputs. Any DataFrame
    needed afterwards must be written out before the scope exits.
    """
    scratch_paths: list[HadoopPath] = []
    token = _scratch_locations.set(scratch_paths)
    try:
        yield
    finally:
        _scratch_locations.reset(token)
        for path in scratch_paths:
            path.discard()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for an intermediate result, deleted when the scratch scope exits."""
    path = new_output_path(spark, purpose)
    if (scratch_paths := _scratch_locations.get()) is not None:
        scratch_paths.append(HadoopPath(spark, path))
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss.

    Checkpointing truncates the lineage, so the shuffle files are cleaned up immediately.
    """
    spark = rows.sparkSession
    with _setup_lock:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
        # Spark reads this setting at DataFrame creation, so enable it only for the select below.
        previous_value = spark.conf.get(_FREE_SHUFFLES_KEY)
        spark.conf.set(_FREE_SHUFFLES_KEY, "true")
        try:
            df = rows.select("*")
        finally:
            spark.conf.set(_FREE_SHUFFLES_KEY, previous_value)
    checkpointed_df = df.checkpoint()
    if (scratch_paths := _scratch_locations.get()) is not None:
        checkpoint_file = (
            checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile()
        )
        scratch_paths.append(HadoopPath(spark, checkpoint_file.get()))
    return checkpointed_df


def materialize_wide(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, for plans that may pack dozens of columns into an array.

    Whole-stage codegen would produce one huge method, which runs several times slower during the
    many seconds the JVM takes to JIT-compile it. To avoid this, the codegen method size is capped
    temporarily, unless the session already sets its own limit.
    """
    spark = rows.sparkSession
    with _setup_lock:
        if (
            apply_limit := _wide_jobs[spark]
            or spark.conf.get(_METHOD_BYTES_KEY, None) is None
        ):
            spark.conf.set(_METHOD_BYTES_KEY, _METHOD_BYTES)
            _wide_jobs[spark] += 1
    if not apply_limit:
        return materialize(rows)
    try:
        return materialize(rows)
    finally:
        with _setup_lock:
            _wide_jobs[spark] -= 1
            if not _wide_jobs[spark]:
                del _wide_jobs[spark]
                spark.conf.unset(_METHOD_BYTES_KEY)


def materialize_and_clean_up(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Checkpoint the DataFrame returned by ``build_df`` and delete its intermediate results."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(materialize, build_df())


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_most: int | None = None
) -> list[Any]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(max_workers=at_most or max(len(actions), 1)) as pool:
        wrap_target = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, wrap_target(action)) for action in actions
        ]
        return [future.result() for future in futures]
