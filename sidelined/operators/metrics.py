"""Evaluation metrics and watch list selection for predictions.

Inputs need the panel's key columns, ``predicted_days`` and, for metrics, ``actual_days``. Ties are broken by key,
so results never depend on partitioning.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sidelined.columns import KEY_COLUMNS, TARGET_COLUMN
from sidelined.functions.sql import literal, over_clause
from sidelined.operators.quantiles import SKETCH_ACCURACY, approx_quantiles_expr
from sidelined.operators.ranking import with_ranks, with_running_total
from sidelined.operators.shaping import aggregate, collect_bounded
from sidelined.runtime.intermediates import materialize

# Percentage of rows included in a watch list.
WATCH_LIST_PERCENT = 10

# Per-row cross-entropy cap, so a fully confident wrong prediction does not make the loss infinite.
MAX_CROSS_ENTROPY = 100

# Number of quantile buckets for approximate ranks. The quantiles are sent to every task, at 8 kB per group.
RANK_QUANTILES = 500
MAX_SKETCHED_GROUPS = 1000

_RISK_SCORE_EXPR = "coalesce(predicted_days, double('inf'))"


def prediction_metrics(
    predictions: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Compute ``n``, ``mae_days``, exact ``spearman`` and ``top_decile_capture`` per group.

    ``top_decile_capture`` is a precision: the fraction of the top predicted decile that missed any days. One sort by
    prediction yields both that decile and the predicted ranks. The ranks are then summed per distinct actual value,
    which avoids a second full sort for the actual ranks (most actual values tie at 0).
    """
    return metrics_from_ranked(rank_by_risk(predictions, group_columns), group_columns)


def metrics_from_ranked(
    ranked_df: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Compute ``prediction_metrics`` from the output of ``rank_by_risk``."""
    predicted_rank = "((group_rows + 1) / 2 - average_rank)"
    totals_by_actual = aggregate(
        ranked_df,
        [*group_columns, "actual_days"],
        "count(*) AS row_count",
        "sum(abs(predicted_days - actual_days)) AS error",
        f"sum({predicted_rank}) AS rank_sum",
        f"sum({predicted_rank} * {predicted_rank}) AS rank_squares",
        f"count_if(place <= group_rows * {WATCH_LIST_PERCENT} DIV 100) AS listed",
    )
    actual_rank = "(rows_before + (row_count - group_rows) / 2)"
    spearman = _pearson_correlation(
        f"sum({actual_rank} * rank_sum)",
        f"sum(row_count * {actual_rank} * {actual_rank})",
        "sum(rank_squares)",
    )
    return aggregate(
        with_running_total(totals_by_actual, "actual_days", group_columns),
        group_columns,
        "sum(row_count) AS n",
        "sum(error) / sum(row_count) AS mae_days",
        f"{spearman} AS spearman",
        "try_divide(sum(IF(actual_days > 0, listed, 0)), sum(listed)) AS top_decile_capture",
    )


def rank_by_risk(
    predictions: DataFrame, group_columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Rank rows by descending prediction. Overflowed and null predictions tie for the top rank."""
    columns = dict.fromkeys(
        [*group_columns, *KEY_COLUMNS, "actual_days", "predicted_days", *keep]
    )
    return with_ranks(
        materialize(predictions.selectExpr(*columns)),
        f"-{_RISK_SCORE_EXPR}",
        KEY_COLUMNS,
        group_columns,
    )


def sketched_spearman(
    predictions: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Estimate ``spearman`` for a few groups with error well below 0.01, using two scans and no full shuffle.

    Values are ranked against their group's approximate quantiles instead of all rows. Ties still share an average
    rank. The quantiles include the minimum and maximum, so only a constant column has constant ranks.
    """
    columns = ["actual_days", "predicted_days"]
    values_df = predictions.selectExpr(
        *group_columns, "actual_days", f"{_RISK_SCORE_EXPR} AS predicted_days"
    )
    materialized_df = materialize(values_df).withColumn(
        "_group", F.xxhash64(*group_columns)
    )
    quantile_exprs = [
        f"{approx_quantiles_expr(column, np.linspace(0, 1, RANK_QUANTILES + 1))} AS {column}"
        for column in columns
    ]
    quantiles = collect_bounded(
        aggregate(materialized_df, ["_group"], *quantile_exprs),
        MAX_SKETCHED_GROUPS,
        "groups",
    )

    ranks = {
        column: _rank_from_quantiles(
            {row["_group"]: np.array(row[column]) for row in quantiles}, column
        )
        for column in columns
    }
    spearman = _pearson_correlation(
        "covar_pop(actual_days, predicted_days)",
        "var_pop(actual_days)",
        "var_pop(predicted_days)",
    )
    return aggregate(
        materialized_df.withColumns(ranks),
        group_columns,
        "count(*) AS n",
        f"{spearman} AS spearman",
    )


def _rank_from_quantiles(quantiles: Mapping[int, np.ndarray], column: str) -> Column:
    """Return each value's average rank among the sorted quantiles of its ``_group``."""

    @F.arrow_udf("double")
    def rank(group_column: pa.Array, value_column: pa.Array) -> pa.Array:
        groups = group_column.to_numpy()
        values = value_column.to_numpy()
        ranks = np.empty(len(values))
        for group in np.unique(groups).tolist():
            boundaries = quantiles[group]
            mask = groups == group
            ranks[mask] = (
                boundaries.searchsorted(values[mask])
                + boundaries.searchsorted(values[mask], "right")
            ) / 2
        return pa.array(ranks)

    return rank("_group", column)


def _pearson_correlation(
    covariance: str, left_variance: str, right_variance: str
) -> str:
    """Build SQL for Pearson's r, clamped to [-1, 1] for rounding error. Zero variance gives null; ``corr`` would fail."""
    return f"try_divide({covariance}, greatest(sqrt({left_variance} * {right_variance}), abs({covariance})))"


def two_part_loss(
    scored_df: DataFrame, group_columns: Sequence[str], reg_weight: str
) -> DataFrame:
    """Compute the network's loss per group: absence cross-entropy plus weighted log-days MAE on positive rows.

    ``reg_weight`` is a SQL expression over the group columns.
    """
    likelihood = f"IF({TARGET_COLUMN} > 0, probability, 1 - probability)"
    loss_terms = aggregate(
        scored_df,
        group_columns,
        "count(*) AS n",
        f"count_if({TARGET_COLUMN} > 0) AS positives",
        f"avg(least(-ln({likelihood}), {MAX_CROSS_ENTROPY}D)) AS cross_entropy",
        f"coalesce(avg(IF({TARGET_COLUMN} > 0, abs(log_days - {TARGET_COLUMN}), NULL)), 0D) AS days_error",
    )
    return loss_terms.selectExpr(
        "*", f"cross_entropy + ({reg_weight}) * days_error AS loss"
    )


def capture_by_percent(
    predictions: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Compute ``listed``, ``hits``, ``hit_rate`` and ``recall`` for the top 1 to 100 percent of each group."""
    bucket_hits = aggregate(
        rank_by_risk(predictions, group_columns),
        [
            *group_columns,
            "group_rows",
            "(100 * place + group_rows - 1) DIV group_rows AS first_percent",
        ],
        "count_if(actual_days > 0) AS hits",
    )
    totals = aggregate(
        bucket_hits.selectExpr("*", "explode(sequence(1, 100)) AS top_percent"),
        [*group_columns, "top_percent"],
        "max(group_rows) * top_percent DIV 100 AS listed",
        "sum(IF(first_percent <= top_percent, hits, 0)) AS hits",
    )
    return totals.selectExpr(
        "*",
        "try_divide(hits, listed) AS hit_rate",
        f"try_divide(hits, max(hits) {over_clause(group_columns)}) AS recall",
    )


def select_top_percent(
    predictions: DataFrame, percent: int = WATCH_LIST_PERCENT
) -> DataFrame:
    """Return exactly the top ``percent`` percent of rows by prediction, rounded down, with their rank in ``place``.

    An approximate quantile, taken a safe margin below the cutoff, filters out most rows before the sort.
    """
    materialized_df = materialize(predictions)
    row_count, lower_bound = _count_and_quantile(
        materialized_df, max(1 - percent / 100 - 10 / SKETCH_ACCURACY, 0)
    )
    ranked_df = with_ranks(
        materialized_df.filter(f"predicted_days >= {literal(lower_bound)}"),
        "-predicted_days",
        KEY_COLUMNS,
    )
    return ranked_df.drop("average_rank", "group_rows").filter(
        f"place <= {row_count * percent // 100}"
    )


def select_approx_top_percent(
    predictions: DataFrame, percent: int = WATCH_LIST_PERCENT
) -> DataFrame:
    """Return roughly the top ``percent`` percent: rows at or above an estimated ``cutoff``. No rows are shuffled."""
    materialized_df = materialize(predictions)
    _, cutoff = _count_and_quantile(materialized_df, 1 - percent / 100)
    return materialized_df.selectExpr(
        "*", f"double({literal(cutoff)}) AS cutoff"
    ).filter("predicted_days >= cutoff")


def _count_and_quantile(
    predictions: DataFrame, fraction: float
) -> tuple[int, float | None]:
    quantile_expr = f"{approx_quantiles_expr('predicted_days', [fraction])}[0]"
    return tuple(aggregate(predictions, [], "count(*)", quantile_expr).first())
