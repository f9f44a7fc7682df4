"""Parquet table I/O and a container for the three source tables."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sidelined.runtime.concurrency import parallel_map
from sidelined.runtime.folders import glob_paths, replacing
from sidelined.sources.schemas import (
    INJURIES,
    PERFORMANCES,
    PROFILES,
    SCHEMAS,
    SchemaError,
    get_required_columns,
)


def get_table_path(data_dir: str, table: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{table}.parquet"


def table_exists(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether the table exists under ``data_dir``."""
    return bool(glob_paths(spark, get_table_path(data_dir, table)))


def require_columns(
    actual_columns: Sequence[str], required_columns: Iterable[str], source: str
) -> None:
    """Raise a ``SchemaError`` listing any required columns that are missing from the source."""
    if missing_columns := [
        name for name in required_columns if name not in actual_columns
    ]:
        raise SchemaError(f"{source} lacks the columns: {', '.join(missing_columns)}")


def conform_to_schema(
    df: DataFrame, table: str, also_needed: Sequence[str] = ()
) -> DataFrame:
    """Select and cast columns by name to match the table's declared schema."""
    actual_columns = df.columns
    required_columns = [
        name
        for name in SCHEMAS[table]
        if name in get_required_columns(table) or name in also_needed
    ]
    require_columns(actual_columns, required_columns, table)
    if df.dtypes == list(SCHEMAS[table].items()):
        return df
    return df.selectExpr(
        *(
            f"CAST({name if name in actual_columns else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in SCHEMAS[table].items()
        )
    )


def read_table(
    spark: SparkSession, data_dir: str, table: str, also_needed: Sequence[str] = ()
) -> DataFrame:
    """Read an input table and conform it to its declared schema.

    The stored columns are validated first, because passing a schema to the reader would silently fill missing columns
    with nulls. ``also_needed`` lists optional columns that the caller requires.
    """
    return conform_to_schema(
        spark.read.parquet(get_table_path(data_dir, table)), table, also_needed
    )


def overwrite_table(
    df: DataFrame, output_dir: str, table: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a table under ``output_dir``, replacing any previous version, and return it read back from storage."""
    path = get_table_path(output_dir, table)
    with replacing(df.sparkSession, path) as write_path:
        df.write.parquet(write_path, partitionBy=list(partition_by) or None)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.selectExpr(*df.columns) if partition_by else stored_df


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small driver-side results, such as coefficients or a loss curve."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@dataclass(frozen=True)
class Sources:
    """The three raw tables from which the panel is built."""

    injuries: DataFrame
    performances: DataFrame
    profiles: DataFrame

    TABLES = (INJURIES, PERFORMANCES, PROFILES)

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, also_needed: Sequence[str] = ()
    ) -> "Sources":
        """Read the three Parquet tables from ``data_dir``."""
        return cls(
            *parallel_map(
                spark,
                lambda table: read_table(spark, data_dir, table, also_needed),
                cls.TABLES,
            )
        )

    def by_name(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by table name."""
        return dict(zip(self.TABLES, (self.injuries, self.performances, self.profiles)))
