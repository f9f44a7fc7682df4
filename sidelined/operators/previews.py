"""Preview a table's first rows in long format, so tables with different schemas can share one report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidelined.functions.sql import literal, over_clause, stack
from sidelined.functions.targets import nan_to_null

# The report's value column for each data type, and the narrower types that are upcast to fit.
_VALUE_COLUMN_BY_TYPE = {
    "bigint": "integer_value",
    "double": "float_value",
    "string": "text_value",
    "timestamp_ntz": "time_value",
}
_WIDENED_TYPES = {"int": "bigint"}


def preview_cells(df: DataFrame, row_count: int) -> DataFrame:
    """Unpivot the first ``row_count`` rows, ordered by all columns, to one row per ``place`` and ``column_name``.

    NaN is treated as null, and nulls sort last. Each value goes in the value column for its type. Each task emits only
    its local top rows, so there is no global sort and the window processes at most ``row_count`` rows.
    """
    dtypes = {name: _WIDENED_TYPES.get(dtype, dtype) for name, dtype in df.dtypes}
    if unsupported_columns := [
        name for name, dtype in dtypes.items() if dtype not in _VALUE_COLUMN_BY_TYPE
    ]:
        raise ValueError(
            f"no value column fits the type of: {', '.join(unsupported_columns)}"
        )

    cleaned_df = df.withColumns(
        {
            name: F.expr(nan_to_null(name))
            for name, dtype in dtypes.items()
            if dtype == "double"
        }
    )
    top_df = cleaned_df.orderBy(*map(F.asc_nulls_last, dtypes)).limit(row_count)
    order_by = ", ".join(f"{name} NULLS LAST" for name in dtypes)
    cell_exprs = [
        (
            literal(name),
            *(
                f"CAST({name if dtype == value_type else 'NULL'} AS {value_type})"
                for value_type in _VALUE_COLUMN_BY_TYPE
            ),
        )
        for name, dtype in dtypes.items()
    ]
    ranked_df = top_df.selectExpr(
        "*", f"row_number() {over_clause([], order_by)} AS _place"
    )
    return ranked_df.selectExpr(
        "_place AS place",
        stack(cell_exprs, ["column_name", *_VALUE_COLUMN_BY_TYPE.values()]),
    )
