"""Readers for job inputs: DataFrames, catalog tables, Parquet files and CSV files.

CSV inputs follow the same :mod:`riskloom.sources.uploads` rules as landed files: each file has its
own header, unparseable values become null, and malformed lines are rejected. So that exports can
be read back, headers may also use table column names and numbers may use scientific notation.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import require_columns
from riskloom.functions.expressions import add_columns, quoted
from riskloom.functions.parsing import (
    csv_fields,
    parse_label,
    parse_moment,
    parse_number,
    parse_whole_number,
)
from riskloom.operators.cleaning import FEATURE_INPUTS
from riskloom.operators.ordering import number_rows
from riskloom.runtime import materialize, new_scratch_path
from riskloom.sources import uploads
from riskloom.sources.folders import Commit, StoredTable, publish
from riskloom.sources.schemas import (
    CARD_COMPONENTS,
    CARD_HEADERS,
    PAYMENT_HEADERS,
    REQUIRED_CARD_COLUMNS,
)
from riskloom.sources.uploads import CARD_LAYOUT, PAYMENT_LAYOUT, UNKNOWN_LAYOUT
from riskloom.storage import HadoopPath


@dataclass(frozen=True)
class Files:
    """An input path, with read options that apply only to CSV files.

    Attributes:
        quoted_line_breaks: Whether quoted fields may span multiple lines. If false, a line with
            an unclosed quote is malformed.
        quarantine: Directory where malformed lines are written, as ``rejected_lines``.
    """

    path: str
    quoted_line_breaks: bool = False
    quarantine: str | None = None


Source = DataFrame | Files | str

# Maps column names to SQL types. A column whose type is None is not cast.
ColumnTypes = Mapping[str, str | None]

_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*){0,2}")
_PAYMENT_TYPES = {
    "arrival_no": "BIGINT",
    "batch_id": "BIGINT",
    "transaction_id": "STRING",
    **FEATURE_INPUTS,
    "is_fraud": "INT",
}
_CARD_TYPES = {
    "row_id": "BIGINT",
    **dict.fromkeys(["elapsed_seconds", *CARD_COMPONENTS, "amount"], "DOUBLE"),
    "is_fraud": "INT",
}
_FEEDBACK_TYPES = {
    "feedback_no": "BIGINT",
    **dict.fromkeys(["alert_id", "status", "notes"], "STRING"),
    "updated_at": "TIMESTAMP_NTZ",
}

# CSV field parser for each SQL type. INT is used only for labels.
_PARSERS = {
    "BIGINT": parse_whole_number,
    "DOUBLE": partial(parse_number, exponent=True),
    "TIMESTAMP_NTZ": parse_moment,
    "INT": parse_label,
}


def read_payments(
    spark: SparkSession, source: Source, in_arrival_order: bool = False
) -> DataFrame:
    """Read typed payments. Unparseable values become null, and missing columns are not added.

    Missing transaction IDs are generated as ``txn_<position>``. With ``in_arrival_order``, a
    missing ``arrival_no`` column is generated from the row position.
    """
    generated_columns = {"transaction_id": "concat('txn_', _position)"}
    if in_arrival_order:
        generated_columns["arrival_no"] = "_position"
    return _read_typed(
        spark, source, _PAYMENT_TYPES, PAYMENT_HEADERS, generated_columns
    )


def read_cards(spark: SparkSession, source: Source, labelled: bool = True) -> DataFrame:
    """Read typed card payments, using the row position as ``row_id`` if the input has none.

    The time, amount and first ten components are required, as is the label if ``labelled``.
    """
    required = [
        name for name in REQUIRED_CARD_COLUMNS if labelled or name != "is_fraud"
    ]
    return _read_typed(
        spark, source, _CARD_TYPES, CARD_HEADERS, {"row_id": "_position"}, required
    )


def read_feedback(spark: SparkSession, source: Source) -> DataFrame:
    """Read typed analyst feedback. All five columns are required."""
    columns = list(_FEEDBACK_TYPES)
    return _read_typed(spark, source, _FEEDBACK_TYPES, {}, {}, columns).select(*columns)


def read_columns(
    spark: SparkSession,
    source: Source,
    column_types: ColumnTypes,
    required: Sequence[str] = (),
) -> DataFrame:
    """Read any table, casting the listed columns where present and adding ``row_id`` if missing."""
    column_types = {"row_id": "BIGINT", **column_types}
    return _read_typed(
        spark, source, column_types, {}, {"row_id": "_position"}, required
    )


def read_raw_source(spark: SparkSession, source: Source) -> DataFrame:
    """Read the source without casting. CSV files are returned as a table of raw lines."""
    df, _ = _inspect_source(spark, source)
    if df is not None:
        return df
    files = _files(source)
    return uploads.read_lines(spark, files.path, files.quoted_line_breaks)


def detect_source_layout(spark: SparkSession, source: Source) -> str:
    """Detect the layout from the source's columns or its first CSV header.

    Returns ``unknown`` if the source is missing or matches no layout.
    """
    try:
        columns = set(_inspect_source(spark, source)[1])
    except FileNotFoundError:
        return UNKNOWN_LAYOUT
    if columns >= set(CARD_LAYOUT.required) or columns >= set(REQUIRED_CARD_COLUMNS):
        return CARD_LAYOUT.name
    return (
        PAYMENT_LAYOUT.name
        if columns >= set(PAYMENT_LAYOUT.required)
        else UNKNOWN_LAYOUT
    )


def _files(source: Files | str) -> Files:
    return source if isinstance(source, Files) else Files(str(source))


def _inspect_source(
    spark: SparkSession, source: Source
) -> tuple[DataFrame | None, list[str]]:
    """Return the source as a DataFrame (``None`` for CSV) and its column names."""
    if isinstance(source, DataFrame):
        return source, source.columns
    path = _files(source).path
    if not HadoopPath(spark, path).matches():
        if _TABLE_NAME_PATTERN.fullmatch(path) and spark.catalog.tableExists(path):
            return _inspect_source(spark, spark.table(path))
        raise FileNotFoundError(f"There is no file, folder or table named {path}")
    if Commit.last(spark, path).number:
        return _inspect_source(spark, StoredTable(spark, path).read())
    header_expr = (
        f"IF(value LIKE 'PAR1%', NULL, nvl({csv_fields('value')}, array())) AS header"
    )
    first_row = spark.read.text(path).selectExpr(header_expr).first()
    if first_row is None:
        raise FileNotFoundError(f"{path} holds no data")
    return (
        _inspect_source(spark, spark.read.parquet(path))
        if first_row.header is None
        else (None, first_row.header)
    )


def _read_typed(
    spark: SparkSession,
    source: Source,
    column_types: ColumnTypes,
    headers: Mapping[str, str],
    generated_columns: Mapping[str, str],
    required: Sequence[str] = (),
) -> DataFrame:
    raw_df = read_raw_source(spark, source)
    if not uploads.is_lines_table(raw_df):
        typed_df = _rename_and_cast(raw_df, headers, column_types)
        require_columns(typed_df.columns, required, "The input")
        return _with_generated_columns(typed_df, generated_columns, typed_df.columns)

    layout = uploads.CsvLayout(
        name="input",
        required=(),
        headers={name: headers.get(name, name) for name in column_types},
        parsers={
            name: _PARSERS[dtype]
            for name, dtype in column_types.items()
            if dtype in _PARSERS
        },
        takes_column_names=True,
    )
    present_columns, common_columns = uploads.get_header_columns(raw_df, layout)
    require_columns(common_columns, required, "An input file")
    parsed = uploads.parse_lines(raw_df, layout)
    if rejected_file := parsed.refused_files.first():
        raise ValueError(f"{rejected_file.file_name} does not begin with a header")
    _warn_rejected_lines(source, parsed.rejected_lines)
    typed_df = parsed.rows.select("file_name", "line_no", *map(quoted, present_columns))
    # Jobs scan their input repeatedly, a few columns at a time. Stage it as Parquet so the CSV is
    # parsed only once.
    staging_path = new_scratch_path(spark, "parsed-csv")
    typed_df.write.parquet(staging_path)
    staged_df = spark.read.schema(typed_df.schema).parquet(staging_path)
    return _with_generated_columns(staged_df, generated_columns, common_columns).drop(
        "file_name", "line_no"
    )


def _warn_rejected_lines(source: Source, rejected_lines: DataFrame) -> None:
    rejected_df = materialize(rejected_lines)
    if isinstance(source, Files) and source.quarantine:
        publish(
            rejected_df.sparkSession, source.quarantine, {"rejected_lines": rejected_df}
        )
    if count := rejected_df.count():
        line = rejected_df.first()
        example = f"line {line.line_no} of {line.file_name}: {line.reason}"
        warnings.warn(
            f"{count} broken CSV lines are left out, such as {example}", stacklevel=4
        )


def _rename_and_cast(
    df: DataFrame, headers: Mapping[str, str], column_types: ColumnTypes
) -> DataFrame:
    present_columns = set(df.columns)
    rename_map = {
        header: name for name, header in headers.items() if name not in present_columns
    }
    renamed_df = df.withColumnsRenamed(
        {old: new for old, new in rename_map.items() if old in present_columns}
    )
    cast_exprs = {
        name: f"try_cast({quoted(name)} AS {column_types[name]})"
        for name, dtype in renamed_df.dtypes
        if column_types.get(name) not in (None, dtype.upper())
    }
    return add_columns(renamed_df, cast_exprs)


def _with_generated_columns(
    df: DataFrame,
    generated_columns: Mapping[str, str],
    complete_columns: Collection[str],
) -> DataFrame:
    """Fill generated columns from each row's ``_position``, skipping ``complete_columns``."""
    fill_exprs = {
        name: f"coalesce({name}, {expr})" if name in df.columns else expr
        for name, expr in generated_columns.items()
        if name not in complete_columns
    }
    if not fill_exprs:
        return df
    if {"file_name", "line_no"} <= set(df.columns):
        numbered = number_rows(df, ["file_name", "line_no"], "_position", first=0)
        return add_columns(numbered.rows, fill_exprs).drop("_position")
    sort_keys = {
        "_file": "input_file_name()",
        "_offset": "input_file_block_start()",
        "_id": "monotonically_increasing_id()",
    }
    numbered = number_rows(
        materialize(add_columns(df, sort_keys)), list(sort_keys), "_position", first=0
    )
    return add_columns(numbered.rows, fill_exprs).drop("_position", *sort_keys)
