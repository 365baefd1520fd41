"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the data directory. Every stage except the last preserves the input columns.

All stages treat null text as empty, accept extra columns with any name, and return an empty
DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.decontamination import remove_contamination
from riskloom.llm.near_duplicates import drop_near_duplicates
from riskloom.llm.packing import pack_documents
from riskloom.llm.quality_rules import filter_by_quality, learn_profiles
from riskloom.llm.queries import END_OF_DOCUMENT_ID, PACKING_TOKENIZER, read_table
from riskloom.llm.repeated_passages import remove_repeated_passages
from riskloom.llm.tokenization import Tokenizer
from riskloom.runtime import new_output_path, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are empty, too short, repetitive, or match no language profile.

    Language profiles are learned from ``docs``. Documents with a null ``lang`` are excluded from
    profiling but go through the same filters. Duplicate rows get the same result.
    """
    return filter_by_quality(docs, learn_profiles(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster.

    The similarity threshold is 80% on five-word shingles. Null ids sort last, and documents with
    no words are retained.
    """
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of at least 50 words that also appear in a document with a smaller id.

    Null ids sort last, and rows with the same id are not deduplicated against each other.
    """
    return remove_repeated_passages(docs, length_column=_get_length_column(docs))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove word 10-grams that appear in the benchmark from every row, regardless of id.

    A row is dropped if all its words are removed, or if the removal creates a new benchmark match.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return remove_contamination(docs, benchmark, length_column=_get_length_column(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into chunks and assign each chunk a position in a 4,096-token sequence."""
    return pack_documents(docs, Tokenizer.load(PACKING_TOKENIZER), END_OF_DOCUMENT_ID)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed token chunks.

    Each stage writes Parquet to ``<output>/<stage>``, which must not already exist, and the next
    stage reads it back. ``output`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output = output or new_output_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


def _get_length_column(docs: DataFrame) -> str | None:
    return "n_chars" if "n_chars" in docs.columns else None
