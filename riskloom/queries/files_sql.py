"""DuckDB reference SQL for the ingest and export queries, written for clarity rather than scale."""

_DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)"
_NUMBER_PATTERN = _DECIMAL_PATTERN + r"([eE][+-]?\d+)?"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
_CATEGORICAL_COLUMNS = ("merchant_category", "transaction_type", "channel", "location")
_REQUIRED_CARD_HEADERS = [
    "Time",
    "Amount",
    "Class",
    *(f"V{number}" for number in range(1, 11)),
]
_REQUIRED_PAYMENT_HEADERS = ["customer_id", "is_fraud"]


def _parsed(expr: str, pattern: str, dtype: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS {dtype}) END"


def _field_sql(name: str) -> str:
    return f"nullif(fields[list_position(header, '{name}')], '')"


_PARSED_LINES = """
SELECT *, len(regexp_extract_all(line_text, '"')) % 2 = 0 AS closed,
    list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda raw: if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw)) AS fields
FROM upload_lines WHERE line_text <> ''"""

_HEADERS = (
    f"SELECT file_name, fields AS header FROM ({_PARSED_LINES}) WHERE line_no = 0"
)


def _valid_records_sql(required_headers: list[str]) -> str:
    return f"""({_PARSED_LINES}) JOIN ({_HEADERS}) USING (file_name)
    WHERE list_has_all(header, {required_headers}) AND line_no > 0 AND closed
        AND len(fields) <= len(header)"""


DETECT_FILE_LAYOUTS = f"""
SELECT file_name,
    CASE WHEN list_has_all(header, {_REQUIRED_CARD_HEADERS}) THEN 'ulb_credit_card'
         WHEN list_has_all(header, {_REQUIRED_PAYMENT_HEADERS}) THEN 'synthetic_original'
         ELSE 'unknown' END AS layout,
    coalesce(len(header), 0)::INT AS column_count,
    count(*) FILTER (line_no > 0 AND line_text <> '') AS data_lines
FROM upload_lines LEFT JOIN ({_HEADERS}) USING (file_name) GROUP BY ALL"""

INGEST_TRANSACTION_FILES = f"""
SELECT file_name, line_no,
    if(list_contains(header, 'transaction_id'), {_field_sql("transaction_id")},
       'txn_' || (row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1))
        AS transaction_id,
    {_field_sql("customer_id")} AS customer_id,
    {_parsed(_field_sql("amount"), _DECIMAL_PATTERN, "DOUBLE")} AS amount,
    {_parsed(_field_sql("timestamp"), _TIMESTAMP_PATTERN, "TIMESTAMP")} AS txn_time,
    {", ".join(f"{_field_sql(name)} AS {name}" for name in _CATEGORICAL_COLUMNS)},
    {_parsed(_field_sql("is_fraud"), "[01]", "INT")} AS is_fraud
FROM {_valid_records_sql(_REQUIRED_PAYMENT_HEADERS)}"""

_COMPONENTS = ", ".join(
    f"{_parsed(_field_sql(f'V{number}'), _NUMBER_PATTERN, 'DOUBLE')} AS v{number}"
    for number in range(1, 29)
)

INGEST_CARD_FILES = f"""
SELECT file_name, line_no,
    {_parsed(_field_sql("Time"), _NUMBER_PATTERN, "DOUBLE")} AS elapsed_seconds, {_COMPONENTS},
    {_parsed(_field_sql("Amount"), _NUMBER_PATTERN, "DOUBLE")} AS amount,
    {_parsed(_field_sql("Class"), "[01]", "INT")} AS is_fraud
FROM {_valid_records_sql(_REQUIRED_CARD_HEADERS)}"""

REQUESTS_WITH_BODY = f"""
SELECT request_id, is_valid,
    if(is_valid, coalesce(body ->> 'transaction_id', 'txn_' || request_id), NULL) AS transaction_id,
    body ->> 'customer_id' AS customer_id, (body ->> 'amount')::DOUBLE AS amount,
    {_parsed("(body ->> 'timestamp')", _TIMESTAMP_PATTERN, "TIMESTAMP")} AS txn_time,
    {", ".join(f"body ->> '{name}' AS {name}" for name in _CATEGORICAL_COLUMNS)}, body
FROM (
    SELECT request_id, coalesce(json_type(whole) = 'OBJECT', false)
            AND coalesce(json_type(whole, '$.amount'), 'NULL')
                IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT') AS is_valid,
        if(is_valid, whole, NULL) AS body
    FROM (SELECT DISTINCT request_id, if(json_valid(payload), payload, NULL) AS whole
          FROM score_requests))"""

PARSE_SCORE_REQUESTS = f"SELECT * EXCLUDE (body) FROM ({REQUESTS_WITH_BODY})"

_EMPTY_AS_NULL = ", ".join(
    f"nullif({name}, '') AS {name}"
    for name in ("transaction_id", "customer_id", *_CATEGORICAL_COLUMNS)
)

EXPORT_TRANSACTIONS_CSV = f"""
SELECT * REPLACE ({_EMPTY_AS_NULL}, if(isnan(amount), NULL, amount) AS amount) FROM transactions"""
