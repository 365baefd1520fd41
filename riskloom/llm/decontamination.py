"""Benchmark contamination detection for training documents, using one FM-index per shard.

Each task splits its documents into shards, indexes one shard at a time and searches it for every
benchmark phrase, so the corpus is read once and never shuffled. The benchmark is broadcast in
blocks of bounded size; each additional block costs another pass over the corpus.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    col,
    expr,
    sort_array,
)

from riskloom.errors import require_columns
from riskloom.llm.batches import (
    TextBatch,
    Columns,
    to_list_array,
    apply_text_udf,
    text_bytes,
)
from riskloom.llm.documents import (
    SPANS_TYPE,
    remove_text_spans,
    unwrap_documents,
    apply_span_removal,
    count_span_words,
    wrap_documents,
)
from riskloom.llm.fm_index import NO_SYMBOL, FMIndex
from riskloom.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    offsets,
    run_indices,
    concat_ranges,
)
from riskloom.operators.ordering import with_running_totals
from riskloom.runtime import materialize

WINDOW_WORDS = 10

# Benchmark block size in bytes. A block can exceed it by at most one item.
BLOCK_BYTES = 4 << 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the word spans in each document that match a benchmark phrase.

    ``benchmark`` has ``item_id`` and ``text``. A phrase is ``window_words`` consecutive words of an
    item, or all of a shorter item. Returns ``doc_id``, ``n_words``, ``n_hit``, the merged word
    ranges ``spans``, and the distinct ``item_ids`` as sorted strings.

    Items without words match nothing, and duplicate items count once. Items with a null id still
    produce spans but are omitted from ``item_ids``. An empty benchmark matches nothing.
    """
    matches = _search_blocks(
        wrap_documents(documents),
        _split_benchmark(benchmark, block_bytes),
        window_words,
    )
    return matches.select(
        "doc_id",
        "n_words",
        count_span_words("spans").alias("n_hit"),
        "spans",
        "item_ids",
    )


def remove_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    length_column: str | None = None,
) -> DataFrame:
    """Remove the spans found by :func:`find_contamination` from each document's text.

    A document is dropped if all its words are removed, or if joining the text around a removed
    span creates a new match, so the result contains no benchmark phrase. Clean documents are
    unchanged. ``length_column`` names a character count column to update.
    """
    blocks = _split_benchmark(benchmark, block_bytes)
    matches = _search_blocks(wrap_documents(documents), blocks, window_words, cut=True)
    cleaned = apply_span_removal(matches.where("NOT rest_has_phrase"), length_column)
    if earlier_blocks := blocks[:-1]:
        # The removal pass could only recheck the edited texts against the last block.
        cleaned = materialize(cleaned)
        rechecked = _search_blocks(
            cleaned.where("size(spans) > 0"), earlier_blocks, window_words
        )
        cleaned = cleaned.unionByName(rechecked).where("size(spans) = 0")
    return unwrap_documents(cleaned, documents)


def _search_blocks(
    df: DataFrame, blocks: Sequence[DataFrame], window_words: int, cut: bool = False
) -> DataFrame:
    """Add each block's matches to wrapped documents. With ``cut``, the last pass sets ``rest``."""
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    df = df.withColumns(
        {"spans": array().cast(SPANS_TYPE), "item_ids": array().cast("ARRAY<STRING>")}
    )
    for block in blocks:
        if block is not blocks[0]:
            # Materialize between passes so executors hold only one block in memory at a time.
            df = materialize(df)
        phrase_index = _build_phrase_index(block.toArrow(), window_words)
        df = df.withColumn(
            "found", _search(df, phrase_index, cut=cut and block is blocks[-1])
        )
        non_null_item_ids = array_compact("found.item_ids")
        df = df.withColumns(
            {
                "n_words": col("found.n_words"),
                "spans": col("found.spans"),
                "rest": col("found.rest"),
                "rest_has_phrase": col("found.rest_has_phrase"),
                "item_ids": sort_array(array_union("item_ids", non_null_item_ids)),
            }
        ).drop("found")
    return df


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split the benchmark into blocks by cumulative size. Always returns at least one block."""
    require_columns(benchmark.columns, ["item_id", "text"], "The benchmark")
    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"), text_bytes()
    )
    size_expr = "1L + octet_length(text) + coalesce(octet_length(item_id), 0)"
    with_totals = with_running_totals(
        items, ["item_id"], {"bytes_so_far": ("sum", size_expr)}
    )
    assigned = materialize(
        with_totals.withColumn("block", expr(f"bytes_so_far DIV {block_bytes}"))
    )
    block_ids = sorted(
        row.block for row in assigned.select("block").distinct().collect()
    ) or [0]
    return [
        assigned.where(col("block") == block_id).select("item_id", "text")
        for block_id in block_ids
    ]


def _build_phrase_index(items: pa.Table, window_words: int) -> dict[str, Any]:
    """Build an inverted index from a block's distinct phrases (rows of word ids) to its items."""
    words = Words.split(items["text"].to_pylist(), NOT_ALPHANUMERIC)
    windows_per_item = np.maximum(words.counts - window_words + 1, words.counts > 0)
    item_idx = run_indices(windows_per_item)
    positions = concat_ranges(words.bounds[:-1], windows_per_item)[:, None] + np.arange(
        window_words
    )
    in_bounds = positions < words.bounds[item_idx + 1, None]
    windows = np.where(in_bounds, words.codes.take(positions, mode="clip"), NO_SYMBOL)
    distinct_phrases, phrase_idx = np.unique(windows, axis=0, return_inverse=True)
    return {
        "vocabulary": words.vocabulary,
        "words": distinct_phrases,
        "items": item_idx[np.argsort(phrase_idx.ravel())],
        "item_bounds": offsets(np.bincount(phrase_idx.ravel())),
        "item_ids": items["item_id"].combine_chunks(),
    }


def _search(df: DataFrame, block_index: dict[str, Any], cut: bool) -> Column:
    broadcast_index = df.sparkSession.sparkContext.broadcast(block_index)

    def search_shard(shard: TextBatch) -> Columns:
        phrase_index = broadcast_index.value
        words = Words.split(shard.texts, NOT_ALPHANUMERIC)
        # In the indexed text, each document is followed by a unique sentinel symbol.
        bounds = offsets(words.counts + 1)
        phrase_idx, starts = _find_occurrences(words, bounds, phrase_index)
        ends = starts + np.count_nonzero(
            phrase_index["words"][phrase_idx] != NO_SYMBOL, axis=1
        )
        doc_idx = np.searchsorted(bounds, starts, side="right") - 1
        spans = _merge_spans(shard.rows["spans"], starts, ends, bounds)
        cleaned_texts = (
            remove_text_spans(shard.texts, words, spans)
            if cut
            else [None] * len(shard.texts)
        )
        return {
            "n_words": words.counts,
            "spans": spans,
            "rest": cleaned_texts,
            "rest_has_phrase": _contains_phrase(cleaned_texts, phrase_index),
            "item_ids": _items_by_document(
                phrase_index, phrase_idx, doc_idx, len(shard.texts)
            ),
        }

    result_schema = f"""
        n_words BIGINT, spans {SPANS_TYPE}, rest BINARY, rest_has_phrase BOOLEAN, item_ids ARRAY<STRING>
    """
    return apply_text_udf(search_shard, result_schema, "spans")


def _contains_phrase(
    texts: Sequence[bytes | None], phrase_index: dict[str, Any]
) -> np.ndarray:
    has_match = np.zeros(len(texts), bool)
    if any(texts):
        words = Words.split([text or b"" for text in texts], NOT_ALPHANUMERIC)
        bounds = offsets(words.counts + 1)
        _, starts = _find_occurrences(words, bounds, phrase_index)
        has_match[np.searchsorted(bounds, starts, side="right") - 1] = True
    return has_match


def _find_occurrences(
    words: Words, bounds: np.ndarray, phrase_index: dict[str, Any]
) -> tuple[np.ndarray, np.ndarray]:
    text = np.empty(bounds[-1], np.int32)
    text[concat_ranges(bounds[:-1], words.counts)] = words.codes
    text[bounds[1:] - 1] = len(words.vocabulary) + np.arange(len(words.counts))
    unknown_symbol = int(text[-1]) + 1
    word_ids = pc.index_in(
        phrase_index["vocabulary"], value_set=words.vocabulary
    ).fill_null(unknown_symbol)
    symbols = np.append(word_ids.to_numpy(), np.int32(NO_SYMBOL))
    return FMIndex(text, unknown_symbol).occurrences(symbols[phrase_index["words"]])


def _merge_spans(
    existing_spans: pa.Array, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Merge new ranges of the indexed text with each other and with the existing spans."""
    doc_offsets = np.repeat(
        bounds[:-1], pc.list_value_length(existing_spans).to_numpy()
    )
    old_starts, old_ends = (
        field.to_numpy() + doc_offsets for field in existing_spans.flatten().flatten()
    )
    start_counts = np.bincount(
        np.concatenate([starts, old_starts]), minlength=bounds[-1]
    )
    end_counts = np.bincount(np.concatenate([ends, old_ends]), minlength=bounds[-1])
    edges = np.flatnonzero(
        np.diff(np.cumsum(start_counts - end_counts) > 0, prepend=False)
    )
    span_bounds = np.searchsorted(edges[::2], bounds)
    doc_offsets = np.repeat(bounds[:-1], np.diff(span_bounds))
    spans = pa.StructArray.from_arrays(
        [edges[::2] - doc_offsets, edges[1::2] - doc_offsets], ["start", "end"]
    )
    return to_list_array(spans, span_bounds)


def _items_by_document(
    phrase_index: dict[str, Any],
    phrase_idx: np.ndarray,
    doc_idx: np.ndarray,
    n_docs: int,
) -> pa.Array:
    doc_idx, phrase_idx = _distinct_pairs(doc_idx, phrase_idx)
    item_starts = phrase_index["item_bounds"][phrase_idx]
    item_counts = phrase_index["item_bounds"][phrase_idx + 1] - item_starts
    items = phrase_index["items"][concat_ranges(item_starts, item_counts)]
    doc_idx, item_idx = _distinct_pairs(np.repeat(doc_idx, item_counts), items)
    bounds = offsets(np.bincount(doc_idx, minlength=n_docs))
    return to_list_array(phrase_index["item_ids"].take(item_idx), bounds)


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique((first << 32) | second), 1 << 32)
