"""Queries that run the text operators on a data directory. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from riskloom.llm.decontamination import find_contamination
from riskloom.llm.language_id import LanguageIdentifier
from riskloom.llm.language_model import score_texts
from riskloom.llm.minhash import Similarity
from riskloom.llm.near_duplicates import find_near_duplicates
from riskloom.llm.packing import (
    SEQUENCE_TOKENS,
    chunk_documents,
    assign_sequence_positions,
)
from riskloom.llm.quality_classifier import QualityClassifier
from riskloom.llm.quality_rules import evaluate_quality, learn_profiles
from riskloom.llm.repeated_passages import find_repeated_passages
from riskloom.llm.token_counts import count_tokens
from riskloom.llm.tokenization import Tokenizer
from riskloom.operators.skew import LookupTable
from riskloom.runtime import new_output_path

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2

# Minimum score for a document to be classified as good quality.
GOOD_QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``conversations`` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` maps to ``fold``. Null IDs are always held out."""
    return expr(f"nvl(crc32(string(doc_id)) % {n_folds} = {fold}, true)")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity over four-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return find_near_duplicates(documents, Similarity(shingle_words=4, percent=80))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and pass/fail flags using language profiles built from the corpus."""
    documents = read_table(spark, data_dir, "documents")
    return evaluate_quality(documents, learn_profiles(documents))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document."""
    return find_repeated_passages(read_table(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of five folds from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = held_out(5, 0)
    identifier = LanguageIdentifier.fit(documents.where(~is_held_out))
    return identifier.predict(documents, is_held_out.alias("held_out"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model fit on six of seven folds."""
    return score_texts(read_table(spark, data_dir, "documents"), ~held_out(7, 2))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's position in the 4,096-token sequences and the CRC-32 of its token IDs."""
    documents = read_table(spark, data_dir, "documents")
    chunks = chunk_documents(
        documents, Tokenizer.load(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return assign_sequence_positions(
        chunks.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )


def token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the sequence length.

    If ``cache_dir`` is not given, a new cache is created for the run.
    """
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        Tokenizer.load(COUNTING_TOKENIZER),
        cache_dir or new_output_path(spark, "token-counts"),
    )
    over_limit_expr = f"n_tokens > {SEQUENCE_TOKENS} AS over_limit"
    return counts.selectExpr("doc_id", "n_bytes", "n_tokens", over_limit_expr, "cached")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram word overlap with the benchmark and the matching items."""
    documents = read_table(spark, data_dir, "documents")
    return find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "spans",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, training on four of five label folds."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = held_out(5, 0)
    labels = (
        read_table(spark, data_dir, "labels")
        .where(~is_held_out)
        .select("doc_id", "quality")
    )
    examples = LookupTable.measure(labels).attach(
        documents.select("doc_id", "text"), ["doc_id"]
    )
    scores = QualityClassifier.fit(examples, "quality").score(
        documents, is_held_out.alias("held_out")
    )
    return scores.withColumn(
        "predicted", (col("score") >= GOOD_QUALITY_THRESHOLD).cast("int")
    )
