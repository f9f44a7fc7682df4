"""Tests for cross-polytope LSH nearest-neighbour search, checked against brute force."""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest

from sidelined.llm import jobs
from sidelined.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from sidelined.llm.neighbours import SearchSettings, nearest_neighbours
from sidelined.llm.reranking import rerank_top_k
from sidelined.sources.tables import create_small_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import read_rows, to_sorted_tuples


def make_embeddings_df(spark, rows):
    return create_small_df(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).coalesce(2)


def recall(results, vectors: dict, query_ids, k) -> float:
    """Assert that the results have the correct ranks and scores, and return recall@k."""
    hits = 0
    for query_id in query_ids:
        scores = {
            vec_id: np.cumsum(np.multiply(vectors[query_id], vector))[-1]
            for vec_id, vector in vectors.items()
        }
        del scores[query_id]
        ranked_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))
        query_rows = [row for row in results if row[0] == query_id]
        retrieved_ids = [
            vec_id for vec_id in ranked_ids if vec_id in {row[2] for row in query_rows}
        ]
        assert (
            query_rows
            == [
                (query_id, rank, vec_id, scores[vec_id])
                for rank, vec_id in enumerate(retrieved_ids, 1)
            ]
            and len(query_rows) == k
        )
        hits += len(set(retrieved_ids) & set(ranked_ids[:k]))
    return hits / (k * len(query_ids))


def test_fast_transform_matches_hadamard_matrix():
    values = np.random.default_rng(1).normal(size=(16, 3))
    assert hadamard_transform(values) == pytest.approx(
        reduce(np.kron, [[[1, 1], [1, -1]]] * 4) @ values / 4
    )


def test_probes_cover_every_bucket_once_in_consistent_order():
    lsh = CrossPolytopeLSH(width=4, bits=8, tables=2)
    vectors = np.random.default_rng(1).normal(size=(5, 4))
    all_probes = lsh.probes(vectors, 1_000)
    assert np.array_equal(
        np.sort(all_probes.reshape(5, -1)), np.tile(np.arange(512), (5, 1))
    )
    assert all(
        np.array_equal(lsh.probes(4 * vectors, count), all_probes[..., :count])
        for count in (1, 7)
    )


@pytest.mark.parametrize("cells", [7, 1 << 20])
def test_reranking_is_exact_over_candidates_regardless_of_pruning_frequency(
    monkeypatch, cells
):
    monkeypatch.setattr("sidelined.llm.reranking.CELLS", cells)
    matrix = np.random.default_rng(1).integers(-1, 2, (60, 4)).astype(float)
    ids = np.arange(60)
    table = pa.table({"id": ids, "vector": matrix.tolist()})
    candidate_blocks = [
        (ids[ids % 2 == 0], ids[40:]),
        (ids, ids[10:40]),
        (ids[:0], ids[:10]),
    ]
    result = rerank_top_k(table, table, 3, 4, candidate_blocks)

    expected = []
    for query_id in ids:
        candidates = [
            vec_id
            for vec_id in range(10, 40 if query_id % 2 else 60)
            if vec_id != query_id
        ]
        expected += [
            (query_id, vec_id)
            for vec_id in sorted(
                candidates,
                key=lambda vec_id: (-matrix[query_id] @ matrix[vec_id], vec_id),
            )[:3]
        ]
    assert (
        list(zip(result["query_id"].to_pylist(), result["vec_id"].to_pylist()))
        == expected
    )


def test_recall_on_sample_embeddings(spark, data_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(data_dir, "embeddings")
    }
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    results = to_sorted_tuples(jobs.similar_embeddings(spark, data_dir))
    assert (
        len(results) == 20 * len(query_ids)
        and recall(results, vectors, query_ids, 20) >= 0.9
    )


def test_recall_with_varying_norms_and_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr("sidelined.llm.neighbours.BLOCK_ROWS", 50)
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(1_200, 12)) * rng.lognormal(0, 0.5, (1_200, 1))
    matrix[::3] = 3 * matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    embeddings_df = make_embeddings_df(spark, vectors.items())
    result_df = nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id % 5 = 0"),
        5,
        SearchSettings(tables=6, bucket_rows=16),
    )
    assert recall(to_sorted_tuples(result_df), vectors, range(0, 1_200, 5), 5) >= 0.9


def test_results_are_independent_of_probe_batching(spark, monkeypatch):
    embeddings_df = make_embeddings_df(
        spark,
        enumerate(
            np.random.default_rng(2).integers(-2, 3, (600, 8)).astype(float).tolist()
        ),
    )
    queries_df = embeddings_df.filter("vec_id % 10 = 0")
    settings = SearchSettings(bucket_rows=4)
    batched_results = to_sorted_tuples(
        nearest_neighbours(embeddings_df, queries_df, 5, settings)
    )
    monkeypatch.setattr("sidelined.llm.neighbours.WAVE_GROWTH", 1_000)
    assert len(batched_results) == 300 and batched_results == to_sorted_tuples(
        nearest_neighbours(embeddings_df, queries_df, 5, settings)
    )


def test_duplicate_vector_ranking_matches_brute_force(spark, either_size):
    vectors = {
        vec_id: [[3.0, 1.0], [-1.0, 2.0], [-1.0, -2.0]][vec_id % 3]
        for vec_id in range(300)
    }
    embeddings_df = make_embeddings_df(
        spark, [*vectors.items(), *[(0, vectors[0])] * 10]
    )
    result_df = nearest_neighbours(embeddings_df, embeddings_df, 4)
    assert recall(to_sorted_tuples(result_df), vectors, range(300), 4) == 1


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark, either_size):
    valid_rows = [
        *[(0, [1.0, 0.0, 0.0])] * 2,
        (1, [-1.0]),
        (3, [2.0, 1.0]),
        *[(2, [2.0, -1.0])] * 2,
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(
            spark, [*valid_rows, (None, [1.0]), *enumerate(invalid_vectors, 10)]
        )
    )
    result_df = nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id IS NULL OR vec_id NOT IN (2, 3)"),
        20,
    )
    assert to_sorted_tuples(result_df) == [
        (0, 1, 2, 2),
        (0, 2, 3, 2),
        (0, 3, 1, -1),
        (1, 1, 0, -1),
        (1, 2, 2, -2),
        (1, 3, 3, -2),
    ]


def test_returns_no_rows_without_queries_or_candidates(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [(1, [1.0])])
    assert all(
        nearest_neighbours(*dfs, 3).collect() == []
        for dfs in [
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        ]
    )
