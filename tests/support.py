"""Helpers for building small tables and comparing results."""

import io
import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sidelined.sources.schemas import SCHEMAS, to_ddl
from sidelined.sources.tables import create_small_df


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with an input table's schema, filling columns missing from a row with null."""
    columns = SCHEMAS[table_name]
    return create_small_df(
        spark, [[row.get(name) for name in columns] for row in rows], to_ddl(columns)
    )


def write_rows(path: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    """Write rows of an input table as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(to_ddl(SCHEMAS[table_name])))
        ),
        path,
    )


def read_rows(data_dir: str | Path, table_name: str) -> list[dict]:
    """Read all rows of a Parquet table in ``data_dir`` without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically by value."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_column_indices = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema[index].type),
    )

    def get_sort_key(row: tuple) -> list:
        values = (
            float(f"{row[index]:.9g}") if isinstance(row[index], float) else row[index]
            for index in sort_column_indices
        )
        return [(value is None, 0 if value is None else value) for value in values]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=get_sort_key
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and allowing for floating-point rounding."""
    assert actual.schema.names == expected.schema.names
    left = to_sorted_tuples(actual)
    right = to_sorted_tuples(expected)
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"
    for actual_row, expected_row in zip(left, right):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and type(left) is type(right)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per input table in ``data_dir``."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        if (path := Path(data_dir, f"{table_name}.parquet")).exists():
            connection.execute(f"CREATE VIEW {table_name} AS SELECT * FROM '{path}'")
    return connection


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
