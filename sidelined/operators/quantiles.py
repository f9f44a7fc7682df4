"""Exact quantiles and the summary statistics derived from them.

Inputs are in long format: group columns and a numeric ``value``. Spark's built-in ``percentile`` holds all distinct
values of a group in one task's memory. These functions instead count the distinct values first and then compute
running totals over range partitions.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from sidelined.functions.sql import array_literal
from sidelined.operators.joins import broadcast_if_small
from sidelined.operators.ranking import with_running_total
from sidelined.operators.shaping import aggregate
from sidelined.runtime.intermediates import materialize_and_count

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2000

# Box plot fences lie this many IQRs beyond the box. The tolerance keeps values on a fence from counting as outliers.
WHISKER_IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9


def compute_distribution(
    df: DataFrame, group_cols: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Return each group's distinct values with ``row_count``, ``rows_before`` and ``group_rows``.

    Nulls and NaNs are excluded. ``weight`` is a SQL expression for the frequency weight of each input row.
    """
    valid_df = df.filter("value IS NOT NULL AND NOT isnan(value)")
    return with_running_total(
        aggregate(valid_df, [*group_cols, "value"], f"sum({weight}) AS row_count"),
        "value",
        group_cols,
    )


def quantile_expr(quantile: float) -> str:
    """Build an aggregate over ``compute_distribution`` output that interpolates at index ``quantile * (n - 1)``."""
    position = f"{quantile}D * (group_rows - 1)"
    lower = f"max(IF(rows_before <= floor({position}), value, NULL))"
    upper = f"max(IF(rows_before <= ceil({position}), value, NULL))"
    return f"IF({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * max({position} - floor({position})))"


def approx_quantiles_expr(column: str, quantiles: Iterable[float]) -> str:
    """Build an aggregate over raw rows that returns an array of approximate quantiles, avoiding the cost of a sort."""
    return f"percentile_approx(double({column}), {array_literal(map(float, quantiles))}, {SKETCH_ACCURACY})"


def medians(df: DataFrame, group_cols: Sequence[str], weight: str = "1") -> DataFrame:
    """Compute the ``median`` of each group that has at least one valid value."""
    return aggregate(
        compute_distribution(df, group_cols, weight),
        group_cols,
        f"{quantile_expr(0.5)} AS median",
    )


def describe(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and quartiles of each group that has at least one valid value."""
    return aggregate(
        _with_mean_and_quartiles(compute_distribution(df, group_cols), group_cols),
        group_cols,
        "sum(row_count) AS n",
        "max(mean) AS mean",
        "sqrt(try_divide(sum(row_count * (value - mean) * (value - mean)), sum(row_count) - 1)) AS stddev",
        "min(value) AS min_value",
        *(f"max({name}) AS {name}" for name in QUARTILES),
        "max(value) AS max_value",
    )


def compute_box_stats(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute quartiles, whiskers (the most extreme values within the fences) and outlier counts per group."""
    fence_margin = f"({WHISKER_IQR_MULTIPLIER}D * (q3 - q1) + {FENCE_TOLERANCE}D)"
    within_fences = f"value BETWEEN q1 - {fence_margin} AND q3 + {fence_margin}"
    return aggregate(
        _with_mean_and_quartiles(compute_distribution(df, group_cols), group_cols),
        group_cols,
        "sum(row_count) AS n",
        *(f"max({name}) AS {name}" for name in QUARTILES),
        f"min(IF({within_fences}, value, NULL)) AS whisker_low",
        f"max(IF({within_fences}, value, NULL)) AS whisker_high",
        f"sum(IF({within_fences}, 0, row_count)) AS outliers",
    )


def _with_mean_and_quartiles(
    distribution_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Join each group's mean and quartiles onto its distinct values."""
    quartile_exprs = [
        f"{quantile_expr(quantile)} AS {name}" for name, quantile in QUARTILES.items()
    ]
    group_stats_df = aggregate(
        distribution_df,
        group_cols,
        "sum(value * row_count) / sum(row_count) AS mean",
        *quartile_exprs,
    )
    return distribution_df.join(
        broadcast_if_small(*materialize_and_count(group_stats_df)), list(group_cols)
    )
