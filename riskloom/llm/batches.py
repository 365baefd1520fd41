"""Helpers for passing text to NumPy code in bounded-size Arrow batches."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Target bytes of text per batch. A batch can exceed this by at most one text.
BATCH_BYTES = 1 << 20

# By default Spark sends up to 64 MiB of text to Python at once, and both sides buffer several
# copies off-heap. Use a lower limit unless the session already sets one.
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES_KEY_DEFAULT = 4 << 20

Columns = Mapping[str, Any]


class TextBatch(NamedTuple):
    """A batch of rows and their texts as UTF-8 bytes."""

    rows: pa.RecordBatch
    texts: list[bytes]

    def texts_by(self, column: str) -> dict[Any, list[bytes]]:
        """Group the texts by the value of ``column``."""
        grouped = defaultdict(list)
        for value, text in zip(self.rows[column].to_pylist(), self.texts):
            grouped[value].append(text)
        return grouped


def text_bytes(text: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("string"), lit("")).cast("binary").alias("text")


def apply_text_udf(
    func: Callable[[TextBatch], Columns],
    schema: str,
    *extra_cols: Column | str,
    text: Column | str = "text",
) -> Column:
    """Apply ``func`` to each text batch and return its per-row results as a struct column."""
    _limit_arrow_batch_size(SparkSession.active())
    build_table = make_table_builder(schema)

    @arrow_udf(StructType.fromDDL(schema))
    def apply(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _iter_bounded_batches(
            map(pa.RecordBatch.from_struct_array, chunks), BATCH_BYTES
        ):
            yield from build_table(func(batch)).to_struct_array().chunks

    # Mark the UDF nondeterministic so the optimiser does not rerun it for a filter on its result.
    return apply.asNondeterministic()(struct(text_bytes(text), *extra_cols))


def map_texts(
    df: DataFrame,
    func: Callable[[Iterator[TextBatch]], Iterable[Columns]],
    schema: str,
    *extra_cols: Column | str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to the text batches of each partition. It may emit any number of rows."""
    _limit_arrow_batch_size(df.sparkSession)
    build_table = make_table_builder(schema)

    def map_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(_iter_bounded_batches(chunks, batch_bytes)):
            yield from build_table(columns).to_batches()

    return df.select(text_bytes(), *extra_cols).mapInArrow(map_partition, schema)


def make_table_builder(schema: str) -> Callable[[Columns], pa.Table]:
    """Return an executor-side function that builds an Arrow table with the given schema.

    Its input columns can be lists, NumPy arrays or Arrow arrays.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.table(
        [columns[name] for name in arrow_schema.names], schema=arrow_schema
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array whose element ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements of a list column and the length of each list."""
    elements = pc.list_flatten(column).to_numpy(zero_copy_only=False)
    return elements, pc.list_value_length(column).to_numpy()


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _ARROW_BATCH_BYTES_KEY_DEFAULT)


def _iter_bounded_batches(
    chunks: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[TextBatch]:
    for chunk in chunks:
        sizes = pc.binary_length(chunk["text"]).to_numpy().astype(np.int64)
        batch_ids = (np.cumsum(sizes) - sizes) // batch_bytes
        batch_starts = np.flatnonzero(np.diff(batch_ids, prepend=-1))
        for start, end in pairwise([*batch_starts, len(sizes)]):
            rows = chunk.slice(start, end - start)
            yield TextBatch(rows, rows["text"].to_pylist())
    # Python workers are reused across tasks, so release the memory this task no longer needs.
    pa.default_memory_pool().release_unused()
