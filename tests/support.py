"""Helpers shared by the tests."""

from __future__ import annotations

import io
import math
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom import TrainingSettings, settings

QUICK_TRAINING = TrainingSettings(trees=8, max_depth=8, folds=2)

# Low thresholds so that a few hundred rows exercise every large-table code path.
LARGE_TABLE_CONF = {
    settings.HEAVY_GROUP_ROWS.key: 12,
    settings.BROADCAST_BYTES.key: 1,
    settings.QUANTILE_VALUES.key: 1,
    settings.NEIGHBOUR_BLOCK_ROWS.key: 8,
    settings.FOREST_BYTES.key: 8_000,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": 4,
}


@contextmanager
def configured(spark: SparkSession, options: Mapping[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the Spark jobs triggered by ``action`` across all threads."""

    def run_marker_job() -> int:
        job_group = uuid.uuid4().hex
        spark.sparkContext.setJobGroup(job_group, "counting jobs")
        spark.range(1).collect()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        while not (
            job_ids := spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)
        ):
            time.sleep(0.01)
        return job_ids[0]

    start_job_id = run_marker_job()
    action()
    return run_marker_job() - start_job_id - 1


def arrow_table(rows: Iterable[Iterable], schema_ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark: SparkSession, rows: Iterable[Iterable], schema_ddl: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema_ddl), schema_ddl)


def physical_plan(rows: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        rows.explain(mode)
    return output.getvalue()


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def tuples(rows: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in rows.toArrow().to_pylist()]


def collect_column(rows: DataFrame, column: str, order_by: str) -> list:
    return rows.orderBy(order_by).toArrow()[column].to_pylist()


def assert_matches_sql(rows: DataFrame, sql: str, data_dir: str) -> None:
    columns, expected = run_sql(sql, data_dir)
    assert rows.columns == columns
    assert_same_rows(tuples(rows), expected)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a 1e-9 tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        matches = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert matches, f"\n     got {actual_row}\nexpected {expected_row}"


def assert_blended_scores(scores: pd.DataFrame) -> None:
    assert (
        scores.fraud_probability.between(0, 1).all()
        and scores.anomaly_score.between(0, 1).all()
    )
    expected_hybrid = 0.7 * scores.fraud_probability + 0.3 * scores.anomaly_score
    assert (scores.hybrid_score == expected_hybrid).all()
    level_idx = np.searchsorted([0.3, 0.5, 0.7], scores.hybrid_score, side="right")
    assert (
        scores.risk_level == np.array(["low", "medium", "high", "critical"])[level_idx]
    ).all()


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC as the fraction of fraud/non-fraud pairs ranked correctly (ties count half)."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    negatives = scores[labels == 0]
    win_rates = [
        (negatives < positive).mean() + (negatives == positive).mean() / 2
        for positive in scores[labels == 1]
    ]
    return float(np.mean(win_rates))


def average_precision(labels: Sequence[int], scores: Sequence[float]) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean(
            [labels[scores >= threshold].mean() for threshold in scores[labels == 1]]
        )
    )


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, int | float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + math.pi / 1000:.5e}" for value in row if isinstance(value, float)
    ]
