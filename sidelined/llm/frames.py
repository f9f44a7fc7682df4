"""Helpers for adding columns to DataFrames with arbitrary schemas.

Added columns overwrite existing columns of the same name. All other columns pass through without leaving the JVM.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from sidelined.operators.joins import lookup_join_with_size
from sidelined.runtime.intermediates import materialize_and_count
from sidelined.runtime.shipping import ship_package

# Target size of each batch slice processed in Python. Rows are never split, so a large row can exceed it.
SLICE_BYTES = 1 << 19

_ROW_OVERHEAD_BYTES = 256

# By default an Arrow batch of text can reach 64 MB, with two copies held off-heap in the JVM and two more in Python.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 22

Kernel = Callable[..., Sequence]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def to_valid_text(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def iter_batch_slices(
    columns: Sequence[pa.Array], slice_bytes: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Split a batch's columns on row boundaries into slices of about ``slice_bytes`` each."""
    row_sizes = np.full(len(columns[0]), _ROW_OVERHEAD_BYTES)
    for column in columns:
        if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        elif pa.types.is_list(column.type):
            row_sizes += 8 * pc.list_value_length(column).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff((np.cumsum(row_sizes) - row_sizes) // slice_bytes, prepend=-1)
    )
    for start, end in pairwise([*starts.tolist(), len(row_sizes)]):
        yield [column[start:end] for column in columns]


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    schema: str,
    kernel_factory: Callable[[], Kernel],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, computed by an Arrow UDF without a shuffle.

    Each task calls ``kernel_factory`` once. The returned kernel takes one Arrow array per input and returns one
    sequence per output column. Also sets the session's Arrow batch byte limit if it is not already configured.
    """
    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            for batch_slice in iter_batch_slices(batch.flatten(), slice_bytes):
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(kernel(*batch_slice), fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)
        pa.default_memory_pool().release_unused()

    input_struct = F.struct(
        *(column.alias(f"input{index}") for index, column in enumerate(inputs))
    )
    result_col = unique_column_name(df, "computed")
    # Mark the UDF nondeterministic, or Catalyst would evaluate it again in a second worker for a filter on its result.
    result_df = df.withColumn(
        result_col,
        F.arrow_udf(apply_kernel, output_schema).asNondeterministic()(input_struct),
    )
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in output_schema.names}
    ).drop(result_col)


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int]
) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


class LookupTable:
    """A narrow table with a unique join key in its first column, materialized once for reuse across joins.

    The table is broadcast if its row count is small enough. Otherwise only the rows for hot keys are broadcast, and
    the rest use a shuffle join.
    """

    def __init__(self, table: DataFrame):
        self.table, self.size = materialize_and_count(table)
        self.key, *self._fields = table.columns

    def join(self, df: DataFrame) -> DataFrame:
        """Left join the lookup table onto ``df`` by its key column. Unmatched rows get nulls."""
        return lookup_join_with_size(df, self.table, self.size, self.key)

    def attach(self, df: DataFrame, key: Column) -> tuple[DataFrame, str]:
        """Like ``join``, but add the lookup values as a single struct column to avoid name collisions.

        Return the joined DataFrame and the generated name of the struct column.
        """
        key_col = unique_column_name(df, "key")
        struct_col = unique_column_name(df, "found")
        lookup_df = self.table.select(
            F.col(self.key).alias(key_col), F.struct(*self._fields).alias(struct_col)
        )
        return (
            lookup_join_with_size(
                df.withColumn(key_col, key), lookup_df, self.size, key_col
            ).drop(key_col),
            struct_col,
        )
