"""DataFrame helpers for aggregating, reshaping and deriving columns from SQL expressions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from sidelined.functions.sql import literal, stack


def aggregate(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by the key expressions and compute ``agg_exprs``. With no keys, aggregate the whole DataFrame."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, agg_exprs))


def with_column_evaluated_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column so that downstream filters do not re-evaluate it.

    Catalyst inlines a projected expression into every filter that references it, so strings would be parsed several
    times per row. Generator output is not inlined.
    """
    return df.selectExpr("*", f"explode(array({expression})) AS {name}")


def melt(
    df: DataFrame,
    id_exprs: Sequence[str],
    value_cols: Sequence[str],
    variable_col: str = "column_name",
) -> DataFrame:
    """Unpivot numeric columns to long format, with the column name in ``variable_col`` and ``value`` as a double."""
    stack_rows = [(literal(column), f"double({column})") for column in value_cols]
    return df.selectExpr(*id_exprs, stack(stack_rows, [variable_col, "value"]))


def value_counts(
    df: DataFrame, column: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``row_count`` of each non-null value of a column within each group."""
    return aggregate(
        df.filter(f"{column} IS NOT NULL"),
        [*group_cols, column],
        "count(*) AS row_count",
    )


def get_latest_per_key(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """Return the latest row per key by ``order_cols``. Partial aggregation reduces hot keys before the shuffle."""
    latest_df = aggregate(
        df, [key], f"max_by(struct(*), struct({', '.join(order_cols)})) AS newest"
    )
    return latest_df.selectExpr("newest.*")


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if there are fewer partitions. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ``ValueError`` if it exceeds ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}")
    return rows
