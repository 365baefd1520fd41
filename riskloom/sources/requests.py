"""Parse scoring requests, each with a ``request_id`` and a JSON ``payload`` for one payment."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.functions.expressions import add_columns, alias_expressions
from riskloom.functions.parsing import parse_moment
from riskloom.operators.cleaning import (
    NAME_COLUMNS,
    absent_flag_name,
    fill_missing_names,
)

REQUEST_COLUMNS = ("transaction_id", "customer_id", "amount", "txn_time", *NAME_COLUMNS)

_TEXT_KEYS = ("customer_id", *NAME_COLUMNS)

# VARIANT preserves each value's JSON type and distinguishes a JSON null from a missing key.
_VARIANT_FIELDS = ", ".join(
    f"{key}: VARIANT" for key in ("transaction_id", "amount", *_TEXT_KEYS, "_seal")
)
_ENVELOPE_SCHEMA = (
    f"items ARRAY<STRUCT<{_VARIANT_FIELDS}, `timestamp`: STRING>>, broken STRING"
)
_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'broken')"""


def parse_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate requests and parse them into typed payment columns with an ``is_valid`` flag.

    A request is valid if its payload is exactly one JSON object whose amount, if any, is a number.
    Only invalid requests retain their ``payload``, and their payment columns are null. For
    ``customer_id`` and each of ``NAME_COLUMNS``, ``<key>_absent`` flags a missing JSON key.
    """
    # Spark stops parsing after the first JSON value. To detect trailing content, append a
    # sentinel, which parses as the second item only if nothing else follows that first value.
    sentinel_expr = "string(xxhash64(payload))"
    envelope_expr = (
        f"""concat('{{"items":[', payload, ',{{"_seal":"', {sentinel_expr}, '"}}]}}')"""
    )
    is_valid_expr = f"""coalesce(
        _parsed.broken IS NULL AND size(_parsed.items) = 2
        AND string(get(_parsed.items, 1)._seal) = {sentinel_expr} AND _body IS NOT NULL
        AND coalesce(schema_of_variant(_body.amount), 'VOID') RLIKE '^(VOID|BIGINT|DECIMAL|DOUBLE)',
        false)"""
    validated_df = add_columns(
        requests_df.select("request_id", "payload").distinct(),
        {
            "_parsed": f"from_json({envelope_expr}, '{_ENVELOPE_SCHEMA}', {_STRICT_JSON_OPTIONS})"
        },
        {"_body": "get(_parsed.items, 0)"},
        {"is_valid": is_valid_expr},
        {"_body": "IF(is_valid, _body, NULL)"},
    )
    fallback_id = "IF(is_valid, concat('txn_', request_id), NULL)"
    column_exprs = {
        "payload": "IF(is_valid, NULL, payload)",
        "transaction_id": f"coalesce(string(_body.transaction_id), {fallback_id})",
        "amount": "double(_body.amount)",
        "txn_time": parse_moment("_body.`timestamp`"),
        **{key: f"string(_body.{key})" for key in _TEXT_KEYS},
        **{absent_flag_name(key): f"_body.{key} IS NULL" for key in _TEXT_KEYS},
    }
    return validated_df.select(
        "request_id", "is_valid", *alias_expressions(column_exprs)
    )


def filter_invalid_requests(parsed_df: DataFrame) -> DataFrame:
    """Return the ID and payload of each invalid request."""
    return parsed_df.where("NOT is_valid").select("request_id", "payload")


def requests_to_payments(parsed_df: DataFrame) -> DataFrame:
    """Convert valid requests to payments.

    In ``NAME_COLUMNS``, an explicit JSON null becomes ``unknown`` and a missing key stays null.
    """
    return fill_missing_names(parsed_df.where("is_valid")).selectExpr(
        "request_id", *REQUEST_COLUMNS, "customer_id_absent AS customer_absent"
    )
