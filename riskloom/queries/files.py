"""Ingestion and export queries: landed CSV files, JSON requests and the CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans import ingestion
from riskloom.runtime import new_output_path
from riskloom.sources.exports import export_csv
from riskloom.sources.schemas import load_table
from riskloom.sources.uploads import detect_layouts


def detect_file_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the layout of each landed file from its header."""
    return detect_layouts(load_table(spark, data_dir, "upload_lines"))


def ingest_transaction_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the landed payment files into one typed table, quarantining malformed lines."""
    lines = load_table(spark, data_dir, "upload_lines")
    return ingestion.ingest_payment_files(
        spark, lines, output or new_output_path(spark, "payments")
    )


def ingest_card_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the landed card files that have the required columns into one typed table."""
    lines = load_table(spark, data_dir, "upload_lines")
    return ingestion.ingest_card_files(
        spark, lines, output or new_output_path(spark, "cards")
    )


def parse_score_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse scoring requests into typed payments, flagging and quarantining invalid requests."""
    raw_requests = load_table(spark, data_dir, "score_requests")
    return ingestion.ingest_requests(
        raw_requests, output or new_output_path(spark, "requests")
    )


def export_transactions_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the history as CSV files with headers and read the export back."""
    history = load_table(spark, data_dir, "transactions")
    return export_csv(history, output or new_output_path(spark, "payment-export"))
