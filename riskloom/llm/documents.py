"""Helpers for filtering documents and editing their text while preserving all other columns."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, size, struct, when, xxhash64

from riskloom.errors import require_columns
from riskloom.functions.expressions import quoted
from riskloom.llm.words import Words

# Sorted, disjoint word ranges within a text, zero-based and end-exclusive.
SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"


def wrap_documents(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text``, ``row_key`` and an ``others`` struct of all columns but ``text``.

    Only rows with the same id and text share a ``row_key``, so it can serve as a surrogate key
    when ``doc_id`` is null or not unique.
    """
    require_columns(documents.columns, ["doc_id", "text"], "The table of documents")
    other_columns = [quoted(name) for name in documents.columns if name != "text"]
    return documents.select(
        "doc_id",
        col("text").cast("string").alias("text"),
        xxhash64("doc_id", "text").alias("row_key"),
        struct(*other_columns).alias("others"),
    )


def unwrap_documents(wrapped: DataFrame, documents: DataFrame) -> DataFrame:
    """Restore wrapped documents to the column layout of ``documents``."""
    return wrapped.select(
        *(
            "text" if name == "text" else col("others")[name].alias(name)
            for name in documents.columns
        )
    )


def count_span_words(spans_column: str) -> Column:
    """Count the words covered by a column of spans."""
    return expr(
        f"aggregate({spans_column}, 0L, (words, span) -> words + span.end - span.start)"
    )


def remove_text_spans(
    texts: Sequence[bytes], words: Words, spans: pa.Array
) -> list[bytes | None]:
    """Return each text with its spans removed, or None if it has no spans.

    The segments on either side of a removed span are joined by a newline if the adjacent
    whitespace contained one, and by a space otherwise.
    """
    ranges = (
        [(span["start"], span["end"]) for span in row_spans]
        for row_spans in spans.to_pylist()
    )
    return [
        (
            _remove_byte_spans(text, words.byte_spans(row, row_spans))
            if row_spans
            else None
        )
        for row, (text, row_spans) in enumerate(zip(texts, ranges))
    ]


def remaining_text() -> Column:
    """Return ``rest`` from :func:`remove_text_spans`, falling back to the unmodified ``text``."""
    return coalesce(col("rest").cast("string"), "text").alias("text")


def apply_span_removal(wrapped: DataFrame, length_column: str | None) -> DataFrame:
    """Apply span removal to wrapped documents that have ``spans``, ``rest`` and ``n_words``.

    Rows with no words left are dropped. Where a text changes, ``length_column`` is updated with
    its new length in characters.
    """
    is_unchanged = size("spans") == 0
    remaining = wrapped.where(
        is_unchanged | (count_span_words("spans") < col("n_words"))
    )
    cleaned = remaining.withColumn("text", remaining_text())
    if length_column is None:
        return cleaned
    length = when(is_unchanged, col("others")[length_column]).otherwise(
        F.length("text")
    )
    return cleaned.withColumn("others", col("others").withField(length_column, length))


def _remove_byte_spans(text: bytes, byte_spans: Sequence[tuple[int, int]]) -> bytes:
    bounds = [0, *(offset for span in byte_spans for offset in span), len(text)]
    parts: list[bytes] = []
    whitespace = b""
    for start, end in zip(bounds[::2], bounds[1::2]):
        segment = text[start:end]
        if stripped := segment.strip():
            leading, _, trailing = segment.partition(stripped)
            parts += [b"\n" if b"\n" in whitespace + leading else b" ", stripped]
            whitespace = trailing
        else:
            whitespace += segment
    return b"".join(parts[1:])
