"""Parse CSV files delivered as table rows, with one whole file in each row's ``content`` column.

``from_csv`` parses a single record and maps columns by position, but these files vary in column order and may contain
quoted line breaks. They are therefore split into records and fields with regular expressions inside the JVM. The
dialect is RFC 4180 with LF or CRLF; all quantifiers are possessive, which keeps matching linear in the file size.
"""

from pyspark.sql import DataFrame

from sidelined.functions.sql import array_literal, case_when, is_in, literal
from sidelined.operators.shaping import aggregate, union_all
from sidelined.sources.csv_records import (
    BYTE_ORDER_MARK,
    FIELD,
    QUOTED,
    column_positions,
    field_at,
    header_names,
    split_fields,
    type_records,
)
from sidelined.sources.schemas import get_required_columns
from sidelined.sources.tables import Sources

_VALID_CSV_PATTERN = rf"\A{FIELD}(?:(?:,|\r?\n){FIELD})*+\z"
_RECORD_PATTERN = rf'(?:{QUOTED}|[^"\r\n]++|\r(?!\n))++'

_FILE_COLUMNS = ("file_id", "dataset")


def parse_deliveries(files_df: DataFrame, table: str) -> DataFrame:
    """Parse the files for one source table. The files must already be deduplicated.

    Returns one row per record, with its ``record_no`` and typed columns. Invalid records also have a ``reject_reason``
    and the raw ``record`` text. A file with no records produces one row with a null ``record_no``. So does a rejected
    file, which also has ``file_fault`` set.
    """
    columns = get_required_columns(table)
    text_expr = f"IF(startswith(content, {literal(BYTE_ORDER_MARK)}), substr(content, 2), content) AS text"
    lines_expr = f"IF(text RLIKE {literal(_VALID_CSV_PATTERN)}, regexp_extract_all(text, {literal(_RECORD_PATTERN)}, 0), NULL)"
    lines_df = (
        files_df.filter(f"dataset = {literal(table)}")
        .selectExpr(*_FILE_COLUMNS, text_expr)
        .selectExpr(*_FILE_COLUMNS, f"{lines_expr} AS lines")
    )

    missing_columns_expr = f"array_except({array_literal(columns)}, header)"
    error_cases = [
        ("lines IS NULL", "'broken_quoting'"),
        ("size(lines) = 0", "'no_header'"),
        (
            f"size({missing_columns_expr}) > 0",
            f"concat('missing_columns: ', array_join({missing_columns_expr}, ', '))",
        ),
    ]
    validated_df = lines_df.selectExpr(
        "*", f"{header_names('get(lines, 0)')} AS header"
    ).selectExpr(
        *_FILE_COLUMNS,
        "lines",
        f"{case_when(error_cases)} AS file_fault",
        "size(header) AS width",
        f"{column_positions(columns, 'header')} AS positions",
    )

    data_lines_expr = "IF(file_fault IS NULL, slice(lines, 2, size(lines)), NULL)"
    records_df = validated_df.selectExpr(
        "* EXCEPT (lines)", f"posexplode_outer({data_lines_expr}) AS (line, record)"
    ).selectExpr("*", "line + 1 AS record_no", f"{split_fields('record')} AS fields")
    field_exprs = {
        name: field_at("fields", f"positions[{index}]")
        for index, name in enumerate(columns)
    }
    passthrough_columns = [*_FILE_COLUMNS, "file_fault", "record_no", "record"]
    typed_df = type_records(
        records_df, columns, field_exprs, "size(fields) > width", passthrough_columns
    )
    return typed_df.selectExpr(
        "* EXCEPT (record)", "IF(reject_reason IS NULL, NULL, record) AS record"
    )


def parse_mixed_deliveries(files_df: DataFrame) -> DataFrame:
    """Apply ``parse_deliveries`` to all three source tables and reject files for any other dataset."""
    unknown_dataset_df = files_df.filter(
        f"NOT {is_in('dataset', Sources.TABLES)}"
    ).selectExpr(*_FILE_COLUMNS, "'unknown_dataset' AS file_fault")
    return union_all(
        [
            *(parse_deliveries(files_df, table) for table in Sources.TABLES),
            unknown_dataset_df,
        ]
    )


def get_accepted_records(parsed_df: DataFrame, table: str) -> DataFrame:
    """Return the valid records for one table, each with its ``file_id``."""
    valid_df = parsed_df.filter(
        f"dataset = {literal(table)} AND record_no IS NOT NULL AND reject_reason IS NULL"
    )
    return valid_df.selectExpr("file_id", *get_required_columns(table))


def get_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return rejected records and files with their ``reason``; file-level rejections have a null ``record_no``."""
    reasons_df = parsed_df.selectExpr(
        *_FILE_COLUMNS,
        "record_no",
        "coalesce(file_fault, reject_reason) AS reason",
        "record",
    )
    return reasons_df.filter("reason IS NOT NULL")


def build_ledger_entries(parsed_df: DataFrame) -> DataFrame:
    """Return one row per file with its load status and its accepted and rejected record counts."""
    return aggregate(
        parsed_df,
        _FILE_COLUMNS,
        "IF(count(file_fault) > 0, 'rejected', 'loaded') AS status",
        "count(record_no) - count(reject_reason) AS accepted_records",
        "count(reject_reason) AS rejected_records",
    )
