"""Parse landing files and raw requests into typed tables, quarantining invalid input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.profiles import class_balance
from riskloom.runtime import materialize, scratch_scope
from riskloom.sources import requests, uploads
from riskloom.sources.folders import publish, read_published


@scratch_scope()
def ingest_payment_files(
    spark: SparkSession, source: DataFrame | str, output: str
) -> DataFrame:
    """Ingest payment files from a landing folder or a DataFrame of their raw lines.

    Writes ``rows``, ``rejected_lines``, ``refused_files`` and ``class_balance``; returns the rows.
    """
    return _write_ingested(
        uploads.ingest_payments(uploads.read_lines(spark, source)), output
    )


@scratch_scope()
def ingest_card_files(
    spark: SparkSession, source: DataFrame | str, output: str
) -> DataFrame:
    """Ingest card files, writing the same outputs as :func:`ingest_payment_files`."""
    return _write_ingested(
        uploads.ingest_cards(uploads.read_lines(spark, source)), output
    )


def ingest_requests(raw_df: DataFrame, output: str) -> DataFrame:
    """Parse scoring requests, write the invalid ones to ``quarantine``, and return all requests."""
    parsed_df = materialize(requests.parse_requests(raw_df))
    publish(
        raw_df.sparkSession,
        output,
        {"quarantine": requests.filter_invalid_requests(parsed_df)},
    )
    return parsed_df.select("request_id", "is_valid", *requests.REQUEST_COLUMNS)


def _write_ingested(ingested: uploads.IngestResult, output: str) -> DataFrame:
    spark = ingested.rows.sparkSession
    publish(spark, output, vars(ingested))
    valid_df = read_published(spark, output, "rows")
    publish(spark, output, {"class_balance": class_balance(valid_df)})
    return valid_df
