"""Exact ranks and running totals within groups of any size.

A window function processes each group in a single task. This module instead uses Spark's range partitioning to split
the sorted data evenly, regardless of group skew or ties. A summary with one row per partition and group then provides
each partition's row offset. Group columns and ranked values must not be null.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidelined.functions.sql import over_clause, stack
from sidelined.operators.joins import broadcast_if_small, lookup_join
from sidelined.operators.shaping import aggregate, value_counts
from sidelined.runtime.intermediates import materialize, materialize_and_count
from sidelined.runtime.shipping import ship_package

# Up to this many distinct values across all groups, every group is small enough for a plain window function.
MAX_UNSLICED_VALUES = 200_000

_OFFSETS_PER_BATCH = 65_536


def with_ranks(
    rows: DataFrame,
    value_expr: str,
    tie_break_cols: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Rank the rows of each group by a numeric expression, ascending.

    Adds ``place`` (1-based row number, with ties broken by ``tie_break_cols``), ``average_rank`` (mean ``place`` of
    tied rows) and ``group_rows``. The sort reads its input twice, so materialize expensive inputs first.
    """
    group_cols = [*group_cols, "_table"]
    keyed_df = rows.selectExpr("*", "true AS _table", f"{value_expr} AS _value")
    sorted_df = _sorted_slices(keyed_df, [*group_cols, "_value", *tie_break_cols])

    # Negating the row ID lets min and max also find where a partition's first run of ties ends and its last one starts.
    boundary_expr = "named_struct('value', _value, 'negated_serial', -_serial)"
    agg_exprs = [
        "count(*) AS _rows",
        "min(_serial) AS _first",
        f"min({boundary_expr}) AS _low",
        f"max({boundary_expr}) AS _high",
    ]
    partition_stats_df, num_stats_rows = _compute_partition_offsets(
        sorted_df, group_cols, agg_exprs
    )
    offsets_df = partition_stats_df.selectExpr(
        *group_cols, "_slice", "group_rows", "_before + 1 - _first AS _shift"
    )

    # Midpoint offsets depend on adjacent rows, so mark the UDF nondeterministic to prevent filter pushdown.
    ship_package(rows.sparkSession)
    midpoint_offset_udf = F.arrow_udf(
        _iter_tie_midpoint_offsets, "double"
    ).asNondeterministic()
    midpoints_df = sorted_df.withColumn(
        "_to_middle",
        midpoint_offset_udf(
            F.struct(*group_cols, (F.col("_value") + 0).alias("_value"))
        ),
    )

    joined_df = midpoints_df.join(
        broadcast_if_small(offsets_df, num_stats_rows), [*group_cols, "_slice"]
    )
    joined_df = joined_df.join(
        broadcast_if_small(
            _compute_boundary_ranks(partition_stats_df, group_cols), 2 * num_stats_rows
        ),
        [*group_cols, "_value"],
        "left",
    )
    row_number_expr = "_serial + _shift"
    return joined_df.selectExpr(
        *rows.columns,
        f"{row_number_expr} AS place",
        f"coalesce(_edge_rank, {row_number_expr} + _to_middle) AS average_rank",
        "group_rows",
    )


def with_ranks_by_count(
    rows: DataFrame, column: str, counted: DataFrame | None = None
) -> DataFrame:
    """Add ``average_rank`` for a low-cardinality column, using value counts instead of sorting the rows.

    ``counted`` is an optional DataFrame with the same values that is cheaper to scan.
    """
    counts_df = value_counts(rows if counted is None else counted, column).selectExpr(
        "*", "true AS _table"
    )
    ranks_df = with_running_total(counts_df, column, ["_table"])
    ranks_df = ranks_df.selectExpr(
        column, "rows_before + (row_count + 1) / 2 AS average_rank"
    )
    return lookup_join(rows, ranks_df, column, counted)


def with_running_total(
    counts_df: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Add ``rows_before`` and ``group_rows`` to a DataFrame with one ``row_count`` per group and distinct value."""
    counts_df, num_rows = materialize_and_count(counts_df)
    if num_rows <= MAX_UNSLICED_VALUES:
        return counts_df.selectExpr(
            "*",
            f"sum(row_count) {over_clause(group_cols, value_col)} - row_count AS rows_before",
            f"sum(row_count) {over_clause(group_cols)} AS group_rows",
        )

    sorted_df = _sorted_slices(counts_df, [*group_cols, value_col])
    partition_stats_df, num_rows = _compute_partition_offsets(
        sorted_df, group_cols, ["sum(row_count) AS _rows"]
    )
    return sorted_df.join(
        broadcast_if_small(partition_stats_df, num_rows), [*group_cols, "_slice"]
    ).selectExpr(
        *counts_df.columns,
        f"_before + sum(row_count) {over_clause([*group_cols, '_slice'], value_col)} - row_count AS rows_before",
        "group_rows",
    )


def _sorted_slices(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort, add partition and row IDs, and materialize, since recomputing could change the partition boundaries."""
    id_exprs = [
        "spark_partition_id() AS _slice",
        "monotonically_increasing_id() AS _serial",
    ]
    return materialize(rows.orderBy(*order).selectExpr("*", *id_exprs))


def _compute_partition_offsets(
    sorted_df: DataFrame, group_cols: Sequence[str], agg_exprs: Sequence[str]
) -> tuple[DataFrame, int]:
    """Aggregate by group and partition, then sum ``_rows`` to get each partition's offset and the group total."""
    return materialize_and_count(
        aggregate(sorted_df, [*group_cols, "_slice"], *agg_exprs).selectExpr(
            "*",
            f"sum(_rows) {over_clause(group_cols, '_slice')} - _rows AS _before",
            f"sum(_rows) {over_clause(group_cols)} AS group_rows",
        )
    )


def _compute_boundary_ranks(
    partition_stats_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute average ranks of each partition's first and last values, the only ones whose ties can span partitions."""
    first_run = ("_low.value", "1L", "1 - _low.negated_serial - _first")
    last_run = ("_high.value", "1 - _high.negated_serial - _first", "_rows")
    boundary_runs_df = partition_stats_df.selectExpr(
        *group_cols, "_before", stack([first_run, last_run], ["_value", "_from", "_to"])
    )
    return aggregate(
        boundary_runs_df,
        [*group_cols, "_value"],
        "(min(_before + _from) + max(_before + _to)) / 2 AS _edge_rank",
    )


def _iter_tie_midpoint_offsets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield each row's offset to the midpoint of its run of ties within a sorted partition.

    A run that may continue into the next batch is carried over as a row count.
    """
    last_key, pending_count = None, 0

    def iter_offsets(run_lengths: np.ndarray) -> Iterator[pa.Array]:
        run_ends = np.cumsum(run_lengths)
        for start in range(0, run_lengths.sum(), _OFFSETS_PER_BATCH):
            positions = np.arange(start, min(start + _OFFSETS_PER_BATCH, run_ends[-1]))
            yield pa.array(
                (run_ends - (run_lengths + 1) / 2)[
                    run_ends.searchsorted(positions, "right")
                ]
                - positions
            )

    for batch in batches:
        keys = batch if last_key is None else pa.concat_arrays([last_key, batch])
        run_ends = np.unique(
            np.concatenate(
                [pc.run_end_encode(field).run_ends for field in keys.flatten()]
            )
        )
        run_lengths = np.diff(run_ends, prepend=0).astype(np.int64)
        run_lengths[0] += max(pending_count - 1, 0)
        yield from iter_offsets(run_lengths[:-1])
        last_key = batch[-1:]
        pending_count = run_lengths[-1]
    yield from iter_offsets(np.array([pending_count]))
