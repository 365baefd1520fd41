"""Ingest a landing folder of CSV files with per-file headers and possibly malformed lines.

The folder is read as a lines table (``file_name``, ``line_no``, ``line_text``; line 0 is the
header), so a large file is distributed across tasks like any other rows. Each line is one record.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.expressions import add_columns, array, alias_expressions, text
from riskloom.functions.parsing import (
    csv_fields,
    parse_label,
    parse_moment,
    parse_number,
)
from riskloom.operators.cleaning import NAME_COLUMNS, absent_flag_name
from riskloom.operators.ordering import with_running_totals
from riskloom.operators.skew import LookupTable
from riskloom.runtime import materialize
from riskloom.sources.folders import require_existing_path
from riskloom.sources.schemas import (
    CARD_HEADERS,
    PAYMENT_HEADERS,
    REQUIRED_CARD_COLUMNS,
)

UNKNOWN_LAYOUT = "unknown"


@dataclass(frozen=True)
class CsvLayout:
    """A CSV file layout: its required headers, column-to-header mapping and field parsers."""

    name: str
    required: tuple[str, ...]
    headers: Mapping[str, str]
    parsers: Mapping[str, Callable[[str], str]]
    takes_column_names: bool = False

    def places_in(self, header: str) -> str:
        """Return SQL for each column's 1-based position in the header array, or 0 if absent."""

        def position_expr(column: str, name: str) -> str:
            aliases = dict.fromkeys(
                [name, column] if self.takes_column_names else [name]
            )
            lookups = (
                f"nullif(array_position({header}, {text(alias)}), 0)"
                for alias in aliases
            )
            return f"int(coalesce({', '.join(lookups)}, 0))"

        return array(
            position_expr(column, name) for column, name in self.headers.items()
        )

    def missing_from(self, header: str) -> str:
        """Return SQL for the required names that are missing from the header array."""
        return f"array_except({array(map(text, self.required))}, {header})"


CARD_LAYOUT = CsvLayout(
    name="ulb_credit_card",
    required=tuple(CARD_HEADERS[name] for name in REQUIRED_CARD_COLUMNS),
    headers=CARD_HEADERS,
    parsers=dict.fromkeys(CARD_HEADERS, partial(parse_number, exponent=True))
    | {"is_fraud": parse_label},
)
PAYMENT_LAYOUT = CsvLayout(
    name="synthetic_original",
    required=("customer_id", "is_fraud"),
    headers=PAYMENT_HEADERS,
    parsers={"amount": parse_number, "txn_time": parse_moment, "is_fraud": parse_label},
)

# Files uploaded for scoring need no label, and a payment feed has no required columns.
UNLABELLED_CARD_LAYOUT = replace(
    CARD_LAYOUT,
    required=tuple(
        name for name in CARD_LAYOUT.required if name != CARD_HEADERS["is_fraud"]
    ),
)
FEED_LAYOUT = replace(PAYMENT_LAYOUT, required=())


@dataclass(frozen=True)
class IngestResult:
    """The typed rows, the malformed lines, and the files that do not match the layout."""

    rows: DataFrame
    rejected_lines: DataFrame
    refused_files: DataFrame


def is_lines_table(df: DataFrame) -> bool:
    """Return whether the DataFrame has the columns of a lines table."""
    return {"file_name", "line_no", "line_text"} <= set(df.columns)


def read_lines(
    spark: SparkSession, source: DataFrame | str, multiline: bool = False
) -> DataFrame:
    """Read a CSV file or folder as a lines table. A DataFrame source is returned unchanged.

    With ``multiline``, a line with an unclosed quote is merged with the following lines until the
    quote closes. Files are still distributed across tasks in this mode.
    """
    if isinstance(source, DataFrame):
        return source
    line_sep = "\n" if multiline else None
    split_keys = ["file_name", "_offset"]
    lines = materialize(
        spark.read.text(
            require_existing_path(spark, source), lineSep=line_sep
        ).selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS _offset",
            "monotonically_increasing_id() AS _id",
            "value AS line_text",
        )
    )
    # IDs are consecutive within a file split, so lines can be numbered without shuffling them.
    splits = lines.groupBy(*split_keys).agg(
        *alias_expressions({"first_id": "min(_id)", "lines": "count(*)"})
    )
    lines_before = "sum(lines) OVER (PARTITION BY file_name ORDER BY _offset) - lines"
    id_offsets = LookupTable.build(
        splits.selectExpr(*split_keys, f"{lines_before} - first_id AS _shift")
    )
    lines = id_offsets.attach(lines, split_keys).selectExpr(
        "file_name", "_id + _shift line_no", "line_text"
    )
    return _merge_multiline_records(lines) if multiline else lines


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    def accumulate(df: DataFrame, **totals: tuple[str, str]) -> DataFrame:
        return with_running_totals(df, ["line_no"], totals, by=["file_name"])

    quote_count = """(length(line_text) - length(replace(line_text, '"')))"""
    record_start = f"IF((_quotes - {quote_count}) % 2 = 0, line_no, NULL)"
    tagged_lines = accumulate(
        accumulate(lines, _quotes=("sum", quote_count)), _first=("max", record_start)
    )
    merged_text = r"array_join(sort_array(collect_list(struct(line_no, line_text))).line_text, '\n')"
    record_agg = {"line_text": rf"regexp_replace({merged_text}, '\r\\z', '')"}
    records = tagged_lines.groupBy("file_name", "_first").agg(
        *alias_expressions(record_agg)
    )
    return materialize(records.withColumnRenamed("_first", "line_no"))


def detect_layouts(lines: DataFrame) -> DataFrame:
    """Detect each file's layout from its header, and count its columns and non-empty data lines."""
    cases = " ".join(
        f"WHEN size({layout.missing_from('header')}) = 0 THEN {text(layout.name)}"
        for layout in (CARD_LAYOUT, PAYMENT_LAYOUT)
    )
    return _files(lines).selectExpr(
        "file_name",
        f"CASE {cases} ELSE {text(UNKNOWN_LAYOUT)} END AS layout",
        "size(header) AS column_count",
        "data_lines",
    )


def get_header_columns(
    lines: DataFrame, layout: CsvLayout
) -> tuple[list[str], list[str]]:
    """Return the layout columns present in any file, and those present in every file."""
    positions = _extract_headers(lines).selectExpr(
        f"posexplode({layout.places_in('header')})"
    )
    presence = positions.groupBy("pos").agg(
        *alias_expressions({"some": "any(col > 0)", "all": "every(col > 0)"})
    )
    columns = list(zip(layout.headers, sorted(presence.collect())))
    return [name for name, row in columns if row.some], [
        name for name, row in columns if row.all
    ]


def ingest_cards(lines: DataFrame, labelled: bool = True) -> IngestResult:
    """Parse the card files in a lines table. ``Class`` is required only if ``labelled``."""
    return parse_lines(lines, CARD_LAYOUT if labelled else UNLABELLED_CARD_LAYOUT)


def ingest_payments(lines: DataFrame) -> IngestResult:
    """Parse the payment files in a lines table. Files with no ID column get ``txn_<position>``."""
    return _fill_missing_ids(
        parse_lines(lines, PAYMENT_LAYOUT, marked=["transaction_id"])
    )


def ingest_feed(lines: DataFrame) -> IngestResult:
    """Like :func:`ingest_payments`, but accept any columns and flag those missing from a file."""
    marked = ["transaction_id", "customer_id", *NAME_COLUMNS]
    return _fill_missing_ids(parse_lines(lines, FEED_LAYOUT, marked))


def _fill_missing_ids(payments: IngestResult) -> IngestResult:
    df = payments.rows
    id_absent = absent_flag_name("transaction_id")
    position = {"_position": ("sum", "1")}
    numbered = with_running_totals(
        df.where(id_absent), ["line_no"], position, by=["file_name"]
    )
    with_generated_ids = add_columns(
        numbered, {"transaction_id": "concat('txn_', _position - 1)"}
    )
    with_ids = df.where(f"NOT {id_absent}").unionByName(
        with_generated_ids.drop("_position")
    )
    return replace(payments, rows=with_ids.drop(id_absent))


def parse_lines(
    lines: DataFrame, layout: CsvLayout, marked: Sequence[str] = ()
) -> IngestResult:
    """Parse the files that match the layout, adding an absence flag for each ``marked`` column."""
    valid_headers = _extract_headers(lines).where(
        f"array_size({layout.missing_from('header')}) = 0"
    )
    header_exprs = {"_width": "size(header)", "_places": layout.places_in("header")}
    headers = LookupTable.build(
        valid_headers.select("file_name", *alias_expressions(header_exprs))
    )
    data_lines = lines.where("line_no > 0 AND line_text <> ''")
    reason = """CASE
        WHEN _fields IS NULL THEN 'unclosed quote'
        WHEN size(_fields) > _width THEN 'more fields than the header'
    END"""
    # Emitting the fields from a generator keeps later filters from splitting the line again.
    split_lines = add_columns(
        headers.attach(data_lines, ["file_name"]).where("_width IS NOT NULL"),
        {"_fields": f"explode(array({csv_fields('line_text')}))"},
        {"reason": reason},
    )
    unmatched_files = _files(lines).join(headers.rows, "file_name", "anti")
    missing_columns = {"missing_columns": layout.missing_from("header")}
    return IngestResult(
        rows=_parse_typed_columns(split_lines.where("reason IS NULL"), layout, marked),
        rejected_lines=split_lines.where("reason IS NOT NULL").select(
            *lines.columns, "reason"
        ),
        refused_files=unmatched_files.select(
            "file_name", *alias_expressions(missing_columns)
        ),
    )


def _parse_typed_columns(
    split_lines: DataFrame, layout: CsvLayout, marked: Sequence[str]
) -> DataFrame:
    """Parse the fields, using one ``transform`` per parser to keep the generated code small."""
    position_exprs = {
        column: f"_places[{index}]" for index, column in enumerate(layout.headers)
    }
    columns_by_parser = defaultdict(list)
    for column in layout.headers:
        columns_by_parser[layout.parsers.get(column, str)].append(column)
    field = "nullif(get(_fields, place - 1), '')"
    parsed = {}
    columns = dict.fromkeys(layout.headers)
    for index, (parse, names) in enumerate(columns_by_parser.items()):
        positions = array(position_exprs[name] for name in names)
        parsed[f"_parsed_{index}"] = f"transform({positions}, place -> {parse(field)})"
        columns |= {
            name: f"_parsed_{index}[{offset}]" for offset, name in enumerate(names)
        }
    columns |= {
        absent_flag_name(column): f"{position_exprs[column]} = 0" for column in marked
    }
    return add_columns(split_lines, parsed).select(
        "file_name", "line_no", *alias_expressions(columns)
    )


def _extract_headers(lines: DataFrame) -> DataFrame:
    first_lines = lines.where("line_no = 0 AND line_text <> ''")
    return first_lines.selectExpr("file_name", f"{csv_fields('line_text')} AS header")


def _files(lines: DataFrame) -> DataFrame:
    """Return one row per file with its ``header`` (empty if missing) and ``data_lines`` count."""
    line_count_agg = {"data_lines": "count_if(line_no > 0 AND line_text <> '')"}
    files = lines.groupBy("file_name").agg(*alias_expressions(line_count_agg))
    with_headers = files.join(_extract_headers(lines), "file_name", "left")
    return add_columns(with_headers, {"header": "coalesce(header, array())"})
