"""Pack documents into training sequences using shortest-pack-first histogram packing.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The plan
uses only the length histogram, so its size scales with sequence length rather than corpus size.
Chunks are then assigned to slots by their rank among chunks of the same length.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_list, expr, sort_array, struct

from riskloom.errors import require_columns
from riskloom.llm.batches import TextBatch, Columns, map_texts
from riskloom.llm.documents import wrap_documents
from riskloom.llm.tokenization import ID_TYPE, Tokenizer
from riskloom.llm.words import to_binary_array, offsets, run_indices, concat_ranges
from riskloom.runtime import materialize

SEQUENCE_TOKENS = 4096

# Chunks of equal length are ranked in slices, each holding at most about 1 / _SLICES of all chunks.
_SLICES = 1 << 16


class PackingPattern(NamedTuple):
    """A sequence layout, as (length, repeats) runs, and the number of sequences that use it."""

    tokens: int
    runs: tuple[tuple[int, int], ...]
    sequences: int

    def plus(self, length: int, repeats: int, sequences: int) -> PackingPattern:
        """Return a copy with ``repeats`` more chunks of ``length`` and the given sequence count."""
        runs = dict(self.runs)
        runs[length] = runs.get(length, 0) + repeats
        return PackingPattern(
            self.tokens + length * repeats, tuple(runs.items()), sequences
        )


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Build a packing plan by assigning chunks, longest first, to the shortest packs with room.

    New packs are opened only when no existing pack has room, and take as many chunks of the current
    length as fit. Returns at most three patterns per distinct length, by descending token count.
    """
    if not all(1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every length must lie between 1 and {capacity}")
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if patterns and patterns[0].tokens + length <= capacity:
                shortest, repeats = heappop(patterns), 1
            else:
                repeats = min(capacity // length, remaining)
                shortest = PackingPattern(0, (), remaining // repeats)
            n_extended = min(shortest.sequences, remaining)
            heappush(patterns, shortest.plus(length, repeats, n_extended))
            if n_extended < shortest.sequences:
                heappush(
                    patterns,
                    shortest._replace(sequences=shortest.sequences - n_extended),
                )
            remaining -= n_extended * repeats
    return sorted(patterns, reverse=True)


def chunk_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into full chunks and a remainder.

    Returns ``doc_id``, ``start`` (token offset within the document), ``length``, ``doc_tokens``
    and ``ids`` (little-endian uint32 values). An empty text produces only ``end_id``.
    """

    def chunk_batches(batches: Iterator[TextBatch]) -> Iterator[Columns]:
        encode = tokenizer.encoder()
        for batch in batches:
            ids, bounds = encode(batch.texts)
            ids = np.insert(ids, bounds[1:], end_id)
            doc_tokens = np.diff(bounds) + 1
            chunk_counts = -(-doc_tokens // capacity)
            doc_indices = run_indices(chunk_counts)
            start = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * capacity
            length = np.minimum(doc_tokens[doc_indices] - start, capacity)
            yield {
                "doc_id": batch.rows["doc_id"].take(doc_indices),
                "start": start,
                "length": length,
                "doc_tokens": doc_tokens[doc_indices],
                "ids": to_binary_array(ids, offsets(length) * ID_TYPE.itemsize),
            }

    schema = "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"
    return map_texts(wrap_documents(documents), chunk_batches, schema, "doc_id")


def assign_sequence_positions(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each chunk, both zero-based and without gaps.

    Requires ``doc_id``, ``start`` and ``length``, which fully determine the assignment. Chunks
    that tie on all three, such as those from duplicate rows, still get distinct positions.
    """
    require_columns(
        chunks.columns, ["doc_id", "start", "length"], "The table of pieces"
    )
    spark = chunks.sparkSession
    chunk_struct = struct("*").alias("piece")
    staged = materialize(
        chunks.drop("sequence_id", "offset").select("length", chunk_struct)
    )
    histogram = dict(staged.groupBy("length").count().take(capacity + 1))
    patterns = plan_patterns(histogram, capacity)

    n_chunks = sum(histogram.values())
    slice_counts = {
        "length": pa.array(histogram, pa.int64()),
        "slices": pa.array(
            (-(-n * _SLICES // n_chunks) for n in histogram.values()), pa.int64()
        ),
    }
    salted = staged.join(
        broadcast(spark.createDataFrame(pa.table(slice_counts))), "length"
    ).selectExpr(
        "length", "pmod(xxhash64(piece.doc_id, piece.start), slices) AS slice", "piece"
    )
    slots = _slots_by_rank(
        patterns, salted.groupBy("length", "slice").count().toArrow()
    )

    window_spec = "PARTITION BY length, slice ORDER BY piece.doc_id, piece.start"
    ranked = salted.withColumn("rank", expr(f"row_number() OVER ({window_spec}) - 1"))
    joined = ranked.join(broadcast(spark.createDataFrame(slots)), ["length", "slice"])
    return joined.where("rank >= first_rank AND rank < end_rank").selectExpr(
        "piece.*",
        "first_sequence + (rank + shift) DIV repeats AS sequence_id",
        "first_offset + (rank + shift) % repeats * length AS offset",
    )


def pack_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Split documents with :func:`chunk_documents` and assign each chunk a sequence position."""
    return assign_sequence_positions(
        chunk_documents(documents, tokenizer, end_id, capacity), capacity
    )


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, ``doc_ids``, ``offsets`` and ``ids``.

    ``doc_ids`` and ``offsets`` have one entry per chunk. Token IDs are padded to ``capacity``
    unless the token count is already a power of two.
    """
    pad_hex = np.array(pad_id, ID_TYPE).tobytes().hex()
    padded_size_expr = (
        f"{ID_TYPE.itemsize} * IF(bit_count(n_tokens) = 1, n_tokens, {capacity})"
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
    )
    concat_ids_expr = (
        "aggregate(pieces.ids, X'', (all_ids, ids) -> concat(all_ids, ids))"
    )
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
        f"rpad({concat_ids_expr}, int({padded_size_expr}), X'{pad_hex}') AS ids",
    )


def _slots_by_rank(patterns: Sequence[PackingPattern], slices: pa.Table) -> pa.Table:
    """Map rank ranges within each slice to the pattern runs they fill.

    When sorted by length, runs and slices are two partitionings of the same list of chunks.
    """
    runs, sequence_id = [], 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            runs.append(
                (length, sequence_id, offset, repeats, repeats * pattern.sequences)
            )
            offset += length * repeats
        sequence_id += pattern.sequences
    lengths, first_sequence_ids, first_offsets, repeats, run_sizes = (
        np.array(sorted(runs), np.int64).reshape(-1, 5).T
    )
    slices = slices.sort_by([("length", "ascending"), ("slice", "ascending")])
    run_starts = offsets(run_sizes)
    slice_starts = offsets(slices["count"].to_numpy())
    bounds = np.union1d(run_starts, slice_starts)
    run_idx = np.searchsorted(run_starts, bounds[:-1], side="right") - 1
    slice_idx = np.searchsorted(slice_starts, bounds[:-1], side="right") - 1
    return pa.table(
        {
            "length": lengths[run_idx],
            "slice": slices["slice"].to_numpy()[slice_idx],
            "first_rank": bounds[:-1] - slice_starts[slice_idx],
            "end_rank": bounds[1:] - slice_starts[slice_idx],
            "shift": slice_starts[slice_idx] - run_starts[run_idx],
            "first_sequence": first_sequence_ids[run_idx],
            "first_offset": first_offsets[run_idx],
            "repeats": repeats[run_idx],
        }
    )
