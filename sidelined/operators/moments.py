"""Single-pass means and cross-products of many columns, for correlation, scaling and ridge regression.

One matrix product per Arrow batch replaces hundreds of pairwise aggregates. Partial results are centred and merged as
in Chan, Golub and LeVeque (1979) to avoid losing precision when means are large.
"""

from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sidelined.operators.folding import as_matrix, fold_partitions


class Moments(NamedTuple):
    """Row count, column means, scatter matrix (centred cross-products), and column minima and maxima."""

    rows: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @property
    def varies(self) -> np.ndarray:
        """Mask of non-constant columns. Compares min and max because variance is subject to rounding error."""
        return self.low < self.high

    @property
    def deviation(self) -> np.ndarray:
        """The population standard deviation of each column; NaN for constant columns."""
        return np.where(self.varies, np.sqrt(np.diag(self.scatter) / self.rows), np.nan)

    def correlation(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with NaN for constant columns."""
        matrix = np.clip(
            self.scatter / self.rows / np.outer(self.deviation, self.deviation), -1, 1
        )
        np.fill_diagonal(matrix, np.where(self.varies, 1.0, np.nan))
        return (matrix + matrix.T) / 2


def merge_moments(partial_moments: Iterable[Moments]) -> Moments:
    """Merge partial moments into the moments of the combined rows."""
    counts, means, scatters, minima, maxima = map(np.array, zip(*partial_moments))
    mean = np.average(means, axis=0, weights=counts)
    deltas = means - mean
    scatter = scatters.sum(axis=0) + (deltas.T * counts) @ deltas
    return Moments(
        int(counts.sum()), mean, scatter, minima.min(axis=0), maxima.max(axis=0)
    )


def compute_moments_by_group(
    df: DataFrame, expressions: Sequence[str], group: str
) -> dict[Hashable, Moments]:
    """Compute the moments of non-null numeric expressions, grouped by a low-cardinality key such as season."""
    width = len(expressions)

    def summarize(batches: Iterator[pa.RecordBatch], _: int) -> dict | None:
        acc = {}
        for batch in batches:
            groups, matrix = batch["group"].to_numpy(zero_copy_only=False), as_matrix(
                batch["vector"], width
            )
            acc = _merge(
                [
                    acc,
                    {
                        key: _moments_from_matrix(matrix[groups == key])
                        for key in np.unique(groups).tolist()
                    },
                ]
            )
        return acc or None

    vectors = df.selectExpr(
        f"{group} AS group",
        f"CAST(array({', '.join(expressions)}) AS ARRAY<DOUBLE>) AS vector",
    )
    return fold_partitions(vectors, summarize, _merge) or {}


def compute_moments(df: DataFrame, expressions: Sequence[str]) -> Moments | None:
    """Compute moments over the whole DataFrame, or return None if it is empty."""
    return compute_moments_by_group(df, expressions, group="0").get(0)


def _moments_from_matrix(matrix: np.ndarray) -> Moments:
    mean = matrix.mean(axis=0)
    centred = matrix - mean
    return Moments(
        len(matrix), mean, centred.T @ centred, matrix.min(axis=0), matrix.max(axis=0)
    )


def _merge(summaries: Sequence[dict]) -> dict:
    keys = {key for summary in summaries for key in summary}
    return {
        key: merge_moments(summary[key] for summary in summaries if key in summary)
        for key in keys
    }
