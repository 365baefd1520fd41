"""Text scoring with a corpus-wide n-gram language model, implemented as a backoff automaton.

The model keeps every n-gram, so it grows with the corpus and is never broadcast. Instead:

1. Pack the texts into blocks.
2. For each block, count how often its distinct n-grams occur in its training texts.
3. Sum the counts across blocks, and send each block the totals for its own n-grams.
4. For each block, build and traverse the reachable part of the automaton.

The scores are identical to those of a single automaton built from the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id

from riskloom.errors import require_columns
from riskloom.llm.automaton import BackoffAutomaton, Ngrams, Smoothing
from riskloom.llm.batches import (
    TextBatch,
    Columns,
    flatten_lists,
    to_list_array,
    map_texts,
    make_table_builder,
)
from riskloom.llm.corpus_counts import lookup_corpus_counts, decode_counts
from riskloom.llm.words import to_binary_array, offsets, run_sums
from riskloom.runtime import materialize
from riskloom.settings import ConfigLimit

# Approximate number of bytes of text per block.
BLOCK_BYTES = ConfigLimit("spark.riskloom.llm.modelBlockBytes", 2 << 20)

_BLOCK_SCHEMA = (
    "doc_ids ARRAY<BIGINT>, training ARRAY<BOOLEAN>, sizes ARRAY<BIGINT>, texts BINARY"
)
_SCORE_SCHEMA = """
    doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT,
    base_score DOUBLE, score DOUBLE
"""


def score_texts(
    documents: DataFrame,
    is_training: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
) -> DataFrame:
    """Score every document with a model trained on the rows where ``is_training`` is true.

    Texts are tokenized on whitespace, with A-Z lower-cased and an end token appended; an empty
    text has only that token. Returns ``doc_id``, ``held_out`` (``is_training`` is false or null),
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and two log10
    probabilities: ``base_score`` from add-one smoothed unigram counts and ``score`` from the
    automaton. Duplicate rows are counted each time. With no training text, both scores are 0.
    """
    require_columns(documents.columns, ["doc_id", "text"], "The table of documents")
    if order < 1:
        raise ValueError("order must be at least 1")
    blocks = _build_blocks(documents, coalesce(is_training, lit(False)))
    n_blocks = blocks.count()
    # Process one n-gram length at a time, longest first, to minimize peak disk usage.
    counts_by_length = [
        _ngram_counts(blocks, n_blocks, length) for length in range(order, 0, -1)
    ]
    train_tokens, vocab_size = (
        counts_by_length[-1].selectExpr("sum(occurrences)", "sum(kinds)").first()
    )
    build_table = make_table_builder(_SCORE_SCHEMA)

    def score_block(block: pa.Table, corpus_counts: pa.Table) -> pa.Table:
        ngrams = Ngrams.of(_unpack_texts(block), order)
        corpus_counts = corpus_counts.sort_by(
            [("length", "ascending"), ("shard", "ascending")]
        )
        ngram_ids = np.concatenate(
            [level.first + np.argsort(level.keys) for level in ngrams.levels]
        )
        counts = np.zeros(len(ngram_ids) + 1, np.int64)
        counts[ngram_ids] = decode_counts(corpus_counts)
        root_total = train_tokens + vocab_size + 1
        scores = BackoffAutomaton(ngrams, counts, root_total, smoothing).traverse(
            ngrams.stream
        )
        unigram_counts = counts[ngrams.levels[0].ending_at]
        n_tokens = np.diff(ngrams.bounds)
        return build_table(
            {
                "doc_id": block["doc_ids"][0].values,
                "held_out": ~flatten_lists(block["training"])[0],
                "n_tokens": n_tokens,
                "n_known": run_sums(unigram_counts > 0, ngrams.bounds),
                "train_tokens": np.full_like(n_tokens, train_tokens),
                "base_score": run_sums(
                    np.log10((unigram_counts + 1) / root_total), ngrams.bounds, float
                ),
                "score": run_sums(scores, ngrams.bounds, float),
            }
        )

    corpus_counts = reduce(DataFrame.union, counts_by_length).drop(
        "occurrences", "kinds"
    )
    cogrouped = blocks.groupBy("block").cogroup(corpus_counts.groupBy("asker"))
    return cogrouped.applyInArrow(score_block, _SCORE_SCHEMA)


def _build_blocks(documents: DataFrame, is_training: Column) -> DataFrame:
    """Pack texts into one row per block, materialized to be stable across passes and retries."""

    def pack_batches(batches: Iterator[TextBatch]) -> Iterator[Columns]:
        for batch in batches:
            bounds = np.array([0, len(batch.texts)])
            yield {
                "doc_ids": to_list_array(batch.rows["doc_id"], bounds),
                "training": to_list_array(batch.rows["training"], bounds),
                "sizes": [[len(text) for text in batch.texts]],
                "texts": [zstandard.compress(b"".join(batch.texts))],
            }

    extra_columns = "doc_id", is_training.alias("training")
    block_bytes = BLOCK_BYTES.of(documents.sparkSession)
    packed = map_texts(
        documents, pack_batches, _BLOCK_SCHEMA, *extra_columns, batch_bytes=block_bytes
    )
    return materialize(packed.withColumn("block", monotonically_increasing_id()))


def _unpack_texts(block: pa.Table | pa.RecordBatch) -> list[bytes]:
    decompressed = zstandard.decompress(block["texts"][0].as_py())
    return to_binary_array(
        decompressed, offsets(flatten_lists(block["sizes"])[0])
    ).to_pylist()


def _ngram_counts(blocks: DataFrame, n_blocks: int, length: int) -> DataFrame:
    """Look up the corpus-wide training counts for each block's n-grams of the given ``length``."""

    def count_block_ngrams(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        ngrams = Ngrams.of(_unpack_texts(block), length)
        level = ngrams.levels[-1]
        is_training = np.repeat(
            flatten_lists(block["training"])[0], np.diff(ngrams.bounds)
        )
        counts = np.bincount(
            level.ending_at[is_training], minlength=level.first + len(level.keys)
        )
        sort_order = np.argsort(level.keys)
        return level.keys[sort_order], counts[level.first + sort_order]

    corpus_counts = lookup_corpus_counts(
        blocks.drop("doc_ids"), n_blocks, count_block_ngrams
    )
    return corpus_counts.withColumn("length", lit(length))
