"""Token counting, cached per distinct text and tokenizer version."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, sha2, unhex

from riskloom.llm.batches import TextBatch, Columns, map_texts, text_bytes
from riskloom.llm.documents import wrap_documents
from riskloom.llm.joins import filter_by_row_keys
from riskloom.llm.tokenization import Tokenizer
from riskloom.operators.skew import SkewedKeys
from riskloom.runtime import materialize
from riskloom.sources.folders import StoredTable

CACHE_SCHEMA = "tokenizer STRING, content BINARY, n_tokens BIGINT"


def count_tokens(
    documents: DataFrame, tokenizer: Tokenizer, cache_folder: str
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and whether the count was ``cached``.

    The cache is keyed by the SHA-256 digests of the normalised text and the tokenizer version.
    One document per missing digest is tokenized, and the new counts are appended to the cache
    atomically. Duplicates are matched by digest, so their texts are not shuffled to one task.

    Normalisation only encodes text as UTF-8 and treats null as empty text (zero tokens), because
    case, whitespace and Unicode form can all affect the count.
    """
    df = wrap_documents(documents)
    content_hash = unhex(sha2(text_bytes(), 256)).alias("content")
    n_bytes = length(text_bytes()).cast("long").alias("n_bytes")
    digests = materialize(df.select("doc_id", "row_key", content_hash, n_bytes))
    distinct_digests = digests.groupBy("content").agg(
        F.min("row_key").alias("row_key"), count("*").alias("count")
    )

    cache = StoredTable(documents.sparkSession, cache_folder, CACHE_SCHEMA)
    cached_counts = cache.read().where(col("tokenizer") == tokenizer.version)
    cached_counts = cached_counts.select("content", "n_tokens").dropDuplicates(
        ["content"]
    )
    lookup_df = materialize(distinct_digests.join(cached_counts, "content", "left"))
    hits = lookup_df.where("n_tokens IS NOT NULL")
    misses = lookup_df.where("n_tokens IS NULL")

    counts = hits.selectExpr("content", "n_tokens", "true AS cached")
    if num_misses := misses.count():
        # Filter on the smaller key set: misses for a warm cache, or rows to skip for a cold one.
        if 2 * num_misses <= digests.count():
            uncached_df = filter_by_row_keys(df, misses)
        else:
            uncached_df = filter_by_row_keys(
                df, digests.join(misses, "row_key", "anti"), keep=False
            )
        new_counts = _encoded(uncached_df.select("text", content_hash), tokenizer)
        appended_counts = cache.read([cache.append(new_counts)])
        counts = counts.union(
            appended_counts.selectExpr("content", "n_tokens", "false AS cached")
        )
    result_df = SkewedKeys.among(lookup_df, ["content"]).left_join(digests, counts)
    return result_df.select("doc_id", "n_bytes", "n_tokens", "cached")


def _encoded(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    def count_batch_tokens(batches: Iterator[TextBatch]) -> Iterator[Columns]:
        encode = tokenizer.encoder()
        for batch in batches:
            yield {
                "content": batch.rows["content"],
                "n_tokens": np.diff(encode(batch.texts)[1]),
            }

    counts = map_texts(
        texts, count_batch_tokens, "content BINARY, n_tokens BIGINT", "content"
    ).distinct()
    return counts.select(lit(tokenizer.version).alias("tokenizer"), "*")
