"""Cross-document deduplication of repeated passages.

Near-duplicate paragraphs are found with MinHash LSH. Candidates that collide in a band are
verified by exact Jaccard similarity, verified pairs are clustered into connected components, and
each component is kept only in its earliest document.

Paragraph matching misses passages embedded in other text, so every sliding window of the minimum
length also gets a single MinHash. Windows with the same MinHash are compared by a hash of all
their words, and exact duplicates are removed regardless of position.

Words are split on whitespace with A-Z lowercased, and each line is treated as a paragraph.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    regexp_count,
    size,
    when,
    xxhash64,
)

from riskloom.functions.expressions import add_columns
from riskloom.llm.batches import (
    TextBatch,
    Columns,
    to_list_array,
    map_texts,
    matrix_to_list_array,
    apply_text_udf,
)
from riskloom.llm.documents import (
    SPANS_TYPE,
    remove_text_spans,
    remaining_text,
    unwrap_documents,
    apply_span_removal,
    count_span_words,
    wrap_documents,
)
from riskloom.llm.joins import filter_by_row_keys, with_group_aggregates
from riskloom.llm.linking import hub_pairs, link_similar, with_classes
from riskloom.llm.minhash import (
    SHINGLE_SET_SCHEMA,
    ShingleSets,
    Similarity,
    lsh_buckets,
)
from riskloom.llm.words import Words, differs_from_previous, run_indices, window_hashes
from riskloom.operators.skew import LookupTable
from riskloom.runtime import materialize_and_clean_up, materialize

MIN_PASSAGE_WORDS = 50
PARAGRAPH_SIMILARITY = Similarity(miss_rate=1e-4)

# Maximum number of MinHash values across all LSH bands.
_BAND_HASHES = 128

# Order documents by id, with null ids last.
_DOC_ORDER_KEY = f"nvl(bigint(doc_id), {2**63 - 1}L)"


def find_repeated_passages(
    documents: DataFrame,
    similarity: Similarity = PARAGRAPH_SIMILARITY,
    least_words: int = MIN_PASSAGE_WORDS,
) -> DataFrame:
    """Find passages of ``least_words`` or more words also present in a document with a smaller id.

    Returns ``doc_id``, ``n_removed_words``, ``n_removed_paragraphs`` (whole-paragraph matches), the
    merged word ranges ``spans``, and ``text`` with those spans removed. All other text is
    unchanged, and nulls are preserved.

    Duplicates within a document, or between rows with the same id, are ignored.
    Rows with a null id are ordered last.
    """
    return _with_spans(wrap_documents(documents), similarity, least_words).select(
        "doc_id",
        count_span_words("spans").alias("n_removed_words"),
        expr("nvl(paragraphs, 0) AS n_removed_paragraphs"),
        "spans",
        remaining_text(),
    )


def remove_repeated_passages(
    documents: DataFrame,
    similarity: Similarity = PARAGRAPH_SIMILARITY,
    least_words: int = MIN_PASSAGE_WORDS,
    length_column: str | None = None,
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_passages` from each document's text.

    Documents that lose all their words are dropped; those without duplicates are unchanged.
    ``length_column`` names an optional character count column to update.
    """
    spans_df = _with_spans(wrap_documents(documents), similarity, least_words)
    word_counts_df = spans_df.withColumn(
        "n_words", regexp_count("text", lit(r"[^\x20\x09-\x0D]+"))
    )
    return unwrap_documents(
        apply_span_removal(word_counts_df, length_column), documents
    )


def _with_spans(df: DataFrame, similarity: Similarity, least_words: int) -> DataFrame:
    if least_words < 1:
        raise ValueError("least_words must be at least 1")
    texts = df.selectExpr("row_key", f"{_DOC_ORDER_KEY} AS seniority", "text")
    paragraphs = materialize_and_clean_up(
        lambda: _find_repeated_paragraphs(texts, similarity, least_words)
    )
    removals = materialize_and_clean_up(
        lambda: _merge_ranges(
            paragraphs.union(_find_repeated_windows(texts, least_words))
        )
    )
    spans_df = LookupTable.measure(removals).attach(df, ["row_key"])

    def remove_spans(batch: TextBatch) -> Columns:
        return {
            "rest": remove_text_spans(
                batch.texts, Words.split(batch.texts), batch.rows["spans"]
            )
        }

    spans = coalesce("spans", array().cast(SPANS_TYPE))
    cleaned = apply_text_udf(
        remove_spans, "rest BINARY", "spans", text=when(size("spans") > 0, col("text"))
    )
    return spans_df.withColumn("spans", spans).withColumn("rest", cleaned["rest"])


def _exclude_first_document(occurrences: DataFrame, key: str) -> DataFrame:
    """Return the occurrences of each key, excluding those in its earliest document."""
    agg_exprs = "min(seniority) AS first", "min(seniority) < max(seniority) AS shared"
    duplicates = with_group_aggregates(occurrences, key, *agg_exprs, having="shared")
    return duplicates.where("seniority > first")


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each document's overlapping and adjacent word ranges into ``spans``."""
    window_spec = "PARTITION BY row_key ORDER BY start, end"
    prev_max_end = f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    numbered_ranges = add_columns(
        ranges,
        {"opens": f"start > nvl({prev_max_end}, -1)"},
        {"span_no": f"count_if(opens) OVER ({window_spec})"},
    )
    spans = numbered_ranges.groupBy("row_key", "span_no").agg(
        expr("struct(min(start) AS start, max(end) AS end) AS span"),
        expr("count_if(is_paragraph) AS paragraphs"),
    )
    return spans.groupBy("row_key").agg(
        expr("sort_array(collect_list(span)) AS spans"),
        expr("sum(paragraphs) AS paragraphs"),
    )


def _find_repeated_paragraphs(
    texts: DataFrame, similarity: Similarity, least_words: int
) -> DataFrame:
    rows_per_band = similarity.longest_key(_BAND_HASHES)
    num_bands = similarity.tries(rows_per_band)

    def shingle_paragraphs(batch: TextBatch) -> tuple[ShingleSets, Columns]:
        words = Words.split(batch.texts)
        newline_offsets = np.flatnonzero(
            np.frombuffer(words.joined, np.uint8) == ord("\n")
        )
        ends = np.searchsorted(words.starts, newline_offsets)
        sizes = np.diff(ends, prepend=0)
        starts = (ends - sizes)[sizes >= least_words]
        sizes = sizes[sizes >= least_words]
        text_indices = run_indices(words.counts)[starts]
        return ShingleSets.of(
            words.hashes(), starts, sizes, similarity.shingle_words
        ), {
            "row_key": batch.rows["row_key"].take(text_indices),
            "seniority": batch.rows["seniority"].take(text_indices),
            "start": starts - words.bounds[text_indices],
            "end": starts - words.bounds[text_indices] + sizes,
        }

    def compute_buckets(batches: Iterator[TextBatch]) -> Iterator[Columns]:
        for shingle_sets, positions in map(shingle_paragraphs, batches):
            buckets = lsh_buckets(shingle_sets.signatures(num_bands, rows_per_band))
            yield {
                **positions,
                "node": shingle_sets.nodes(),
                "buckets": matrix_to_list_array(buckets),
            }

    def compute_shingle_sets(batches: Iterator[TextBatch]) -> Iterator[Columns]:
        return (
            shingle_sets.columns()
            for shingle_sets, _ in map(shingle_paragraphs, batches)
        )

    schema = """
        row_key BIGINT, seniority BIGINT, start INT, end INT, node BIGINT, buckets ARRAY<BIGINT>
    """
    paragraphs = materialize(
        map_texts(texts, compute_buckets, schema, "row_key", "seniority")
    )
    nodes = materialize(
        paragraphs.groupBy("node").agg(
            count("*").alias("count"),
            F.min("row_key").alias("row_key"),
            any_value("buckets").alias("buckets"),
        )
    )
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_members = materialize(with_group_aggregates(node_buckets, "bucket"))
    candidates = materialize(
        nodes.select("node", "row_key").join(bucket_members, "node", "semi")
    )
    shingles_df = map_texts(
        filter_by_row_keys(texts, candidates),
        compute_shingle_sets,
        SHINGLE_SET_SCHEMA,
        "row_key",
        "seniority",
    )
    shingles_df = shingles_df.join(candidates, "node", "semi")
    components = link_similar(
        bucket_members, hub_pairs(bucket_members), shingles_df, similarity.percent
    )
    clustered_df = with_classes(paragraphs.drop("buckets"), components, nodes)
    duplicates = (
        _exclude_first_document(clustered_df, "class")
        .select("row_key", "start", "end")
        .distinct()
    )
    return duplicates.withColumn("is_paragraph", lit(True))


def _find_repeated_windows(texts: DataFrame, width: int) -> DataFrame:
    def compute_anchors(batch: TextBatch) -> Columns:
        words = Words.split(batch.texts)
        starts = words.window_starts(width)
        anchors = _window_minhashes(words.hashes(), width)[starts]
        text_indices = run_indices(words.counts)[starts]
        is_run_start = differs_from_previous(anchors) | differs_from_previous(
            text_indices
        )
        bounds = np.searchsorted(
            text_indices[is_run_start], np.arange(len(batch.texts) + 1)
        )
        return {
            "anchors": to_list_array(anchors[is_run_start], bounds),
            "end": words.counts,
        }

    def hash_candidate_windows(batch: TextBatch) -> Columns:
        words = Words.split(batch.texts)
        hashes = words.hashes()
        starts = words.window_starts(width)
        is_candidate = pc.is_in(
            _window_minhashes(hashes, width)[starts], batch.rows["anchors"].flatten()
        )
        starts = starts[is_candidate.to_numpy(zero_copy_only=False)]
        bounds = np.searchsorted(starts, words.bounds)
        return {
            "start": to_list_array(
                starts - np.repeat(words.bounds[:-1], np.diff(bounds)), bounds
            ),
            "stretch": to_list_array(
                window_hashes(hashes, width)[starts].view(np.int64), bounds
            ),
        }

    sketch = apply_text_udf(compute_anchors, "anchors ARRAY<BIGINT>, end INT").alias(
        "sketch"
    )
    content_hash = xxhash64("text").alias("content")
    sketches = materialize(texts.select("row_key", "seniority", content_hash, sketch))
    # Later exact copies of a text are removed in full, so only the first needs window comparison.
    first_seen_df = with_group_aggregates(
        sketches, "content", "min(seniority) AS first", how="left"
    )
    duplicate_docs = first_seen_df.where(f"seniority > first AND sketch.end >= {width}")
    doc_anchors = first_seen_df.where("first IS NULL OR seniority = first").selectExpr(
        "row_key", "explode(array_distinct(sketch.anchors)) AS anchor"
    )
    shared_anchors = with_group_aggregates(doc_anchors, "anchor").groupBy("row_key")
    anchor_lookup = LookupTable.build(
        shared_anchors.agg(collect_set("anchor").alias("anchors"))
    )
    candidates = anchor_lookup.attach(texts, ["row_key"], sketches).where(
        "anchors IS NOT NULL"
    )

    windows_col = apply_text_udf(
        hash_candidate_windows, "start ARRAY<INT>, stretch ARRAY<BIGINT>", "anchors"
    )
    hashed_df = materialize(
        candidates.select("row_key", "seniority", windows_col.alias("found"))
    )
    windows = hashed_df.selectExpr(
        "row_key", "seniority", "inline(arrays_zip(found.start, found.stretch))"
    )
    duplicate_windows = _exclude_first_document(windows, "stretch").selectExpr(
        "row_key", "start", f"start + {width} AS end"
    )
    full_doc_ranges = duplicate_docs.selectExpr("row_key", "0", "sketch.end")
    return duplicate_windows.union(full_doc_ranges).withColumn(
        "is_paragraph", lit(False)
    )


def _window_minhashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute the MinHash (anchor) of each ``width``-word window, using half-width shingles.

    Identical windows share an anchor. Consecutive windows usually do too, so few are distinct.
    """
    shingle_words = (width + 1) // 2
    shingles = window_hashes(hashes, shingle_words)
    return window_hashes(shingles, width - shingle_words + 1, np.minimum).view(np.int64)
