"""Estimate the uncertainty of prediction metrics by resampling players.

Uses the Poisson bootstrap, with each player's weight in each resample derived from a hash of the player ID. Tasks need
no coordination, all models are evaluated on the same resamples, and no rows are duplicated or shuffled.

Rows are ranked only once. The first pass builds a fine-grained histogram of those ranks per resample. Its cumulative
counts give each resample's top decile and the ranks used in the second pass. Both are interpolated within a bin.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sidelined.operators.folding import fold_partitions
from sidelined.operators.metrics import WATCH_LIST_PERCENT

METRICS = ("mae_days", "spearman", "top_decile_capture")

# With this many resamples, the estimated standard deviation has a relative error of about 4 percent.
DEFAULT_RESAMPLES = 300

# Histograms take 32 bytes per bin and resample, or 2.5 MB per group. Groups with no more rows than bins are exact.
RANK_BINS = 256

_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(k)) for k in range(12)])

ColumnArrays = dict[str, np.ndarray]


def compute_bootstrap_metrics(
    ranked_df: DataFrame, group: str, resamples: int = DEFAULT_RESAMPLES, seed: int = 0
) -> dict[int, dict[str, np.ndarray]]:
    """Compute ``METRICS`` per resample for a small number of groups. Undefined metrics are NaN.

    ``ranked_df`` must be materialized ``rank_by_risk`` output that includes ``actual_rank``, the ascending rank of the
    actual days. ``group`` is an integer expression identifying the group in which each row was ranked.
    """
    input_df = ranked_df.selectExpr(
        f"{group} AS group",
        f"xxhash64(player_id, {seed}L) AS player",
        "group_rows",
        "place - 0.5D AS listed_at",
        "group_rows + 0.5D - average_rank AS predicted_at",
        "actual_rank - 0.5D AS actual_at",
        "int(actual_days > 0) AS hit",
        "coalesce(abs(predicted_days - actual_days), 0D) AS error",
    )
    counts = _sum_per_group(input_df, resamples, _count_draws_per_bin)
    sums = _sum_per_group(input_df, resamples, partial(_sum_errors_and_ranks, counts))
    return {
        group_id: dict(
            zip(METRICS, _compute_metrics(counts[group_id], sums[group_id])[:, 1:])
        )
        for group_id in counts
    }


def compute_gap_standard_error(new_values: np.ndarray, old_values: np.ndarray) -> float:
    """Return the standard deviation of a metric's gap across resamples, ignoring NaNs, or 0 if fewer than two remain.

    The result is rounded to six significant digits to mask floating-point differences caused by summation order.
    """
    with np.errstate(invalid="ignore", over="ignore"):
        gaps = new_values - old_values
        gaps = gaps[~np.isnan(gaps)]
        if np.isinf(gaps).any():
            return math.inf
        return float(f"{gaps.std(ddof=1):.6g}") if len(gaps) > 1 else 0.0


def compute_bootstrap_weights(player_hashes: np.ndarray, resamples: int) -> np.ndarray:
    """Return Poisson weights by player hash (row) and resample (column). Column 0 is the original sample (all ones)."""
    # Constants are from the SplitMix64 generator.
    bits = player_hashes.view(np.uint64)[:, None] + np.arange(
        resamples + 1, dtype=np.uint64
    ) * np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    draws = _POISSON_CDF.searchsorted((bits ^ (bits >> 31)) / 2.0**64).astype(float)
    draws[:, 0] = 1
    return draws


def _sum_per_group(
    rows: DataFrame,
    resamples: int,
    stat_fn: Callable[[int, ColumnArrays, np.ndarray], np.ndarray],
) -> dict[int, np.ndarray]:
    """Sum ``stat_fn(group, column_arrays, draws)`` over all batches for each group."""

    def merge_totals(
        partials: Sequence[dict[int, np.ndarray]],
    ) -> dict[int, np.ndarray]:
        return {
            group: sum(totals[group] for totals in partials if group in totals)
            for group in set().union(*partials)
        }

    def summarize_partition(
        batches: Iterator[pa.RecordBatch], _: int
    ) -> dict[int, np.ndarray] | None:
        totals = {}
        for batch in batches:
            group_ids = batch["group"].to_numpy()
            for group in np.unique(group_ids).tolist():
                column_arrays = {
                    name: batch[name].to_numpy()[group_ids == group]
                    for name in batch.schema.names
                }
                draws = compute_bootstrap_weights(column_arrays["player"], resamples)
                totals[group] = totals.get(group, 0) + stat_fn(
                    group, column_arrays, draws
                )
        return totals or None

    return fold_partitions(rows, summarize_partition, merge_totals) or {}


def _assign_rank_bins(rows: ColumnArrays, rank_col: str) -> np.ndarray:
    return (rows[rank_col] * RANK_BINS // rows["group_rows"]).astype(int)


def _count_draws_per_bin(_: int, rows: ColumnArrays, draws: np.ndarray) -> np.ndarray:
    """Build per-resample histograms of draws by predicted rank, actual rank and ``place``, and of hits by ``place``."""
    hits = draws * rows["hit"][:, None]
    histogram_specs = [
        ("predicted_at", draws),
        ("actual_at", draws),
        ("listed_at", draws),
        ("listed_at", hits),
    ]
    counts = np.zeros((len(histogram_specs), RANK_BINS, draws.shape[1]))
    for histogram, (rank_col, weights) in zip(counts, histogram_specs):
        bins = _assign_rank_bins(rows, rank_col)
        order = bins.argsort()
        nonempty_bins, starts = np.unique(bins[order], return_index=True)
        histogram[nonempty_bins] = np.add.reduceat(weights[order], starts)
    return counts


def _sum_errors_and_ranks(
    counts: dict[int, np.ndarray], group: int, rows: ColumnArrays, draws: np.ndarray
) -> np.ndarray:
    """Compute per-resample weighted sums of absolute errors and of the products and squares of centred ranks."""
    predicted = _compute_centred_ranks(counts[group][0], rows, "predicted_at")
    actual = _compute_centred_ranks(counts[group][1], rows, "actual_at")
    errors = np.where(draws > 0, rows["error"][:, None], 0)
    return np.array(
        [
            (draws * term).sum(axis=0)
            for term in (errors, predicted * actual, predicted**2, actual**2)
        ]
    )


def _compute_centred_ranks(
    histogram: np.ndarray, rows: ColumnArrays, rank_col: str
) -> np.ndarray:
    """Interpolate each row's mean-centred rank per resample from its original relative position within its bin."""
    bins = _assign_rank_bins(rows, rank_col)
    bin_offsets = histogram.cumsum(axis=0) - histogram
    bin_fraction = (rows[rank_col] - bin_offsets[bins, 0]) / histogram[bins, 0]
    return (
        bin_offsets[bins]
        + bin_fraction[:, None] * histogram[bins]
        - histogram.sum(axis=0) / 2
    )


def _compute_metrics(counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
    (_, _, draws, hits), (
        total_error,
        cross_products,
        predicted_squares,
        actual_squares,
    ) = (counts, sums)
    row_count = draws.sum(axis=0)
    watch_list_size = row_count * WATCH_LIST_PERCENT // 100
    watch_list_fraction = np.clip(
        (watch_list_size - draws.cumsum(axis=0) + draws) / np.maximum(draws, 1), 0, 1
    )
    with np.errstate(invalid="ignore", divide="ignore"):
        spearman = cross_products / np.sqrt(predicted_squares * actual_squares)
        return np.array(
            [
                total_error / row_count,
                spearman,
                (watch_list_fraction * hits).sum(axis=0) / watch_list_size,
            ]
        )
