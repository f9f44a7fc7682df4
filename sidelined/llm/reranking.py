"""The per-task stage of vector search: exact top-k reranking of each query's candidate rows."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from sidelined.operators.folding import as_matrix

# Approximate maximum number of elements in a working array.
CELLS = 1 << 20

# Query indices, and the indices of the rows to compare with each of those queries.
CandidateGroup = tuple[np.ndarray, np.ndarray]


def rerank_top_k(
    queries: pa.Table,
    rows: pa.Table,
    k: int,
    width: int,
    candidate_groups: Iterable[CandidateGroup] | None = None,
) -> pa.Table:
    """Return the top ``k`` rows for each query as ``query_id``, ``vec_id``, ``score`` and the ``row`` index.

    Both tables have ``id`` and ``vector`` columns. A query-row pair must not appear in more than one of the
    ``candidate_groups``; by default every query is compared with every row. Queries may have a ``floor`` column, a
    score that ``k`` rows elsewhere have already reached. Rows clearly below it are pruned.
    """
    if candidate_groups is None:
        candidate_groups = [(np.arange(len(queries)), np.arange(len(rows)))]
    candidates = _TopKCandidates(queries, rows, k, width)
    for group_queries, group_rows in candidate_groups:
        batch_size = max(CELLS // (len(group_rows) + k), 1)
        for start in range(0, len(group_queries), batch_size):
            candidates.compare(group_queries[start : start + batch_size], group_rows)
    query_indices, row_indices, scores = candidates.settle()
    query_ids = queries["id"].take(query_indices)
    row_ids = rows["id"].take(row_indices)
    return pa.table(
        {"query_id": query_ids, "vec_id": row_ids, "score": scores, "row": row_indices}
    )


def vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a vector column to a float64 matrix with one row per vector."""
    return as_matrix(
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors,
        width,
    ).astype(float)


class _TopKCandidates:
    """Tracks the query-row pairs that may still be in a query's top k.

    Rounding in a matrix product varies by position, so the product is only used to prune candidates, with an error
    margin. The remaining scores are recomputed with a fixed summation order, making them identical across tasks.
    """

    def __init__(self, queries: pa.Table, rows: pa.Table, k: int, width: int):
        self._asked = vectors_to_matrix(queries["vector"], width)
        self._indexed = vectors_to_matrix(rows["vector"], width)
        self._query_ids = queries["id"].to_numpy()
        self._row_ids = rows["id"].to_numpy()
        self._k = k
        score_bounds = np.abs(self._asked).sum(axis=1) * np.abs(self._indexed).max(
            initial=0
        )
        self._margins = 4 * width * np.finfo(float).eps * score_bounds
        # Track each query's k highest dot products so far, with the lowest first.
        min_scores = (
            queries["floor"].to_numpy()[:, None]
            if "floor" in queries.column_names
            else -np.inf
        )
        self._leaders = np.full((len(queries), k), min_scores)
        self._parts = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        self._unsettled = 0

    def compare(self, query_indices: np.ndarray, row_indices: np.ndarray) -> None:
        """Score the given queries against the given rows and buffer the pairs in or near the current top k."""
        non_self_mask = (
            self._query_ids[query_indices, None] != self._row_ids[row_indices]
        )
        dot_products = np.where(
            non_self_mask,
            self._asked[query_indices] @ self._indexed[row_indices].T,
            -np.inf,
        )
        self._leaders[query_indices] = np.partition(
            np.hstack([self._leaders[query_indices], dot_products]), -self._k
        )[:, -self._k :]
        query_pos, row_pos = np.nonzero(
            non_self_mask & ~(dot_products < self._floors(query_indices)[:, None])
        )
        self._parts.append(
            (
                query_indices[query_pos],
                row_indices[row_pos],
                dot_products[query_pos, row_pos],
            )
        )
        self._unsettled += len(query_pos)
        if self._unsettled > CELLS:
            self._parts, self._unsettled = [self.settle()], 0

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, row indices and exact scores of each query's top-k pairs."""
        query_indices, row_indices, dot_products = map(
            np.concatenate, zip(*self._parts)
        )
        meets_threshold = ~(dot_products < self._floors(query_indices))
        query_indices = query_indices[meets_threshold]
        row_indices = row_indices[meets_threshold]

        scores = np.empty(len(query_indices))
        batch_size = max(CELLS // self._asked.shape[1], 1)
        for start in range(0, len(query_indices), batch_size):
            batch = slice(start, start + batch_size)
            scores[batch] = (
                self._asked[query_indices[batch]] * self._indexed[row_indices[batch]]
            ).cumsum(axis=1)[:, -1]
        order = np.lexsort((self._row_ids[row_indices], -scores, query_indices))
        top_k = order[
            np.arange(len(order))
            - np.searchsorted(query_indices[order], query_indices[order])
            < self._k
        ]
        return query_indices[top_k], row_indices[top_k], scores[top_k]

    def _floors(self, query_indices: np.ndarray) -> np.ndarray:
        return self._leaders[query_indices, 0] - self._margins[query_indices]
