"""Approximate nearest neighbour search by inner product, using cross-polytope LSH with exact reranking.

Each row is hashed to one bucket per table, and each query to the buckets it probes. A *segment* is a range of 64
adjacent buckets. A vector is shuffled once to each of its segments, with a bitmask of its buckets. Extra probes thus
add little shuffle traffic and replace extra tables, each of which would need another copy of all rows. Within a
segment, one matrix multiplication per bucket scores its rows against the queries that probe it.

The number of segments grows with the row count, and skewed segments are split into blocks on both sides, which bounds
the work per task. Blocks are searched in waves of increasing size and emit only rows that can enter the current top k.
Each query thus receives a small multiple of ``k`` rows per wave, regardless of how many blocks it is scored in.

The number of probes needed depends on how clustered the vectors are, so it is tuned against a brute-force search on a
sample of the queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from sidelined.functions.sql import over_clause
from sidelined.llm.cross_polytope import CrossPolytopeLSH
from sidelined.llm.frames import (
    LookupTable,
    to_list_array,
    iter_batch_slices,
    with_arrow_columns,
)
from sidelined.llm.reranking import (
    CELLS,
    CandidateGroup,
    rerank_top_k,
    vectors_to_matrix,
)
from sidelined.operators.joins import lookup_join_with_size
from sidelined.operators.shaping import aggregate
from sidelined.runtime.intermediates import (
    materialize,
    materialize_and_count,
    materialize_with_metrics,
)
from sidelined.runtime.shipping import ship_package

# Approximate rows per side of a block, reduced if a side's total vector elements would exceed MAX_BLOCK_ELEMENTS.
BLOCK_ROWS = 16_384
MAX_BLOCK_ELEMENTS = 1 << 22

# Each wave multiplies the number of blocks searched so far by this factor.
WAVE_GROWTH = 4

_SEGMENT_BITS = 6
_BLOCK_KEYS = ("segment", "down", "across")
_SCORE_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class SearchSettings:
    """LSH search settings: the number of hash tables, the target rows per bucket and the target recall.

    The search uses the fewest probes that reach ``recall`` on a sample of up to ``sample_queries`` queries. More
    ``tables`` reach that recall with fewer candidates, but all rows are shuffled once per table.
    """

    tables: int = 4
    bucket_rows: int = 128
    recall: float = 0.95
    sample_queries: int = 200
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and inner product ``score``.

    Both inputs require ``vec_id`` and ``embedding``. A query never matches its own id, ties go to the smaller id, and
    scores are summed in double precision in component order. Queries whose probes return fewer than ``k`` rows fall
    back to a brute-force search.

    Rows are dropped if their id is null, or their vector is null, empty, zero, or has a null or non-finite component.
    Shorter vectors are zero-padded. Rows are deduplicated, and queries with the same id share one ranking.
    Other columns are ignored, and empty input gives an empty result.
    """
    ship_package(vectors.sparkSession)
    (vectors, num_vectors, vector_dim), (queries, num_queries, query_dim) = (
        _filter_valid_vectors(vectors),
        _filter_valid_vectors(queries),
    )
    if not (num_vectors and num_queries):
        return _select_top_k(vectors.sparkSession.createDataFrame([], _SCORE_SCHEMA), k)

    vectors, num_vectors = _prune_duplicate_vectors(vectors, num_vectors, k)
    width = 1 << (max(vector_dim, query_dim) - 1).bit_length()
    padded_vector = f"concat(vector, array_repeat(vector[0] - vector[0], {width} - size(vector))) AS vector"
    vectors, queries = vectors.selectExpr("id", padded_vector), queries.selectExpr(
        "id", padded_vector
    )
    bits = max(
        width.bit_length(), math.ceil(math.log2(num_vectors / settings.bucket_rows))
    )
    lsh = CrossPolytopeLSH(width, bits, settings.tables, settings.seed)

    num_probes = _tune_probe_count(vectors, queries, k, lsh, settings)
    top_k_df = _search(
        _assign_buckets(vectors, lsh, 1),
        _assign_buckets(queries, lsh, num_probes),
        num_queries,
        k,
        width,
    )
    complete_ids = top_k_df.filter(f"rank = {k}").selectExpr("query_id AS id")
    incomplete_queries, num_incomplete = materialize_and_count(
        queries.join(complete_ids, "id", "left_anti")
    )
    if not num_incomplete:
        return top_k_df
    single_bucket_dfs = (
        df.selectExpr("*", "0L AS segment", "1L AS buckets")
        for df in (vectors, incomplete_queries)
    )
    exact_df = _search(*single_bucket_dfs, num_incomplete, k, width)
    return top_k_df.join(
        incomplete_queries.selectExpr("id AS query_id"), "query_id", "left_anti"
    ).unionByName(exact_df)


def _filter_valid_vectors(df: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the distinct valid rows as ``id`` and ``vector``, with their count and maximum dimension."""
    element_type = (
        "float" if df.select("embedding").dtypes[0][1] == "array<float>" else "double"
    )
    typed_df = df.selectExpr(
        "bigint(vec_id) AS id", f"cast(embedding AS array<{element_type}>) AS vector"
    )
    is_valid = "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x <> 0)"
    metric_exprs = ["count(*) AS n", "max(size(vector)) AS length"]
    valid_df, metrics = materialize_with_metrics(
        typed_df.filter(is_valid).distinct(), materialize, metric_exprs
    )
    return valid_df, metrics["n"], metrics["length"]


def _prune_duplicate_vectors(
    vectors: DataFrame, num_vectors: int, k: int
) -> tuple[DataFrame, int]:
    """Break ties among identical vectors once instead of per query. Return the remaining rows and their count.

    Identical vectors have the same buckets and scores, so every query ranks them by id, skipping only its own. Keeping
    the first ``k + 1`` therefore leaves the results unchanged and makes the cost of a large duplicate group linear.
    Spark applies the group limit within each partition before the shuffle.
    """
    hashed_df = vectors.selectExpr("*", "xxhash64(vector) AS content")
    duplicate_groups = LookupTable(
        aggregate(hashed_df, ["content"], "count(*) AS copies").filter(
            f"copies > {k + 1}"
        )
    )
    if not duplicate_groups.size:
        return vectors, num_vectors
    flagged_df = duplicate_groups.join(hashed_df)
    ranked_df = flagged_df.filter("copies IS NOT NULL").withColumn(
        "place", F.expr(f"row_number() {over_clause(['vector'], 'id')}")
    )
    pruned_df = ranked_df.filter(f"place <= {k + 1}").select(vectors.columns)
    return materialize_and_count(
        flagged_df.filter("copies IS NULL").select(vectors.columns).union(pruned_df)
    )


def _assign_buckets(df: DataFrame, lsh: CrossPolytopeLSH, num_probes: int) -> DataFrame:
    """Return one row per vector and ``segment``, with a ``buckets`` bitmask covering its first ``num_probes`` probes."""
    shift = min(_SEGMENT_BITS, lsh.bits)

    def hash_batch(vectors: pa.Array) -> list:
        buckets = np.sort(
            lsh.probes(vectors_to_matrix(vectors, lsh.width), num_probes).reshape(
                len(vectors), -1
            )
        )
        segments, offsets = np.divmod(buckets, 1 << shift)
        starts = np.diff(segments, prepend=-1) > 0
        masks = np.bitwise_or.reduceat(1 << offsets.ravel(), np.flatnonzero(starts))
        return [
            to_list_array(values, starts.sum(axis=1))
            for values in (segments[starts], masks)
        ]

    batch_rows = max(
        CELLS
        // (lsh.tables * max(2 * lsh.width, num_probes * num_probes.bit_length())),
        1,
    )
    schema = "segments array<bigint>, masks array<bigint>"
    hashed_df = with_arrow_columns(
        df, [F.col("vector")], schema, lambda: hash_batch, batch_rows * 8 * lsh.width
    )
    return materialize(hashed_df).selectExpr(
        "id", "vector", "inline(arrays_zip(segments, masks)) AS (segment, buckets)"
    )


def _tune_probe_count(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    lsh: CrossPolytopeLSH,
    settings: SearchSettings,
) -> int:
    """Return the number of probes per table needed to reach the target recall on a sample of queries."""
    sample = queries.dropDuplicates(["id"]).orderBy(
        F.xxhash64("id", F.lit(settings.seed))
    )
    sample = sample.limit(settings.sample_queries).toArrow()

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best_rows = None
        for batch in batches:
            for batch_slice in iter_batch_slices(batch.columns):
                rows = pa.table(batch_slice, ["id", "vector"])
                rows = (
                    rows if best_rows is None else pa.concat_tables([best_rows, rows])
                )
                top_k = rerank_top_k(sample, rows, k, lsh.width)
                best_rows = rows.take(np.unique(top_k["row"]))
        if best_rows is not None:
            yield from top_k.append_column(
                "vector", rows["vector"].take(top_k["row"])
            ).drop_columns("row").to_batches()

    scores_df = vectors.mapInArrow(
        score_partition, f"{_SCORE_SCHEMA}, vector {vectors.dtypes[1][1]}"
    )
    ground_truth = _select_top_k(scores_df, k).toArrow()
    if not len(ground_truth):
        return 1
    neighbour_buckets = lsh.probes(
        vectors_to_matrix(ground_truth["vector"], lsh.width), 1
    )
    query_ids = ground_truth["query_id"].to_numpy()

    num_probes = 1
    while True:
        probe_counts = []
        for query_id, vector in zip(
            sample["id"].to_pylist(), vectors_to_matrix(sample["vector"], lsh.width)
        ):
            hits = (
                neighbour_buckets[query_ids == query_id]
                == lsh.probes(vector[None], num_probes)
            ).any(axis=1)
            probe_counts.append(
                np.where(hits.any(axis=1), hits.argmax(axis=1), num_probes) + 1
            )
        required_probes = int(
            np.quantile(np.concatenate(probe_counts), settings.recall, method="higher")
        )
        if required_probes <= num_probes:
            return required_probes
        num_probes *= 8


def _search(
    vectors: DataFrame, queries: DataFrame, num_queries: int, k: int, width: int
) -> DataFrame:
    """Return each query's top ``k`` among the vectors that share one of its ``buckets`` in a ``segment``."""

    def score_block(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        return rerank_top_k(
            query_block,
            vector_block,
            k,
            width,
            _iter_bucket_candidates(query_block, vector_block),
        ).drop_columns("row")

    vectors, queries, num_query_block_pairs = _partition_into_blocks(
        vectors, queries, min(BLOCK_ROWS, max(MAX_BLOCK_ELEMENTS // max(width, k), 1))
    )
    top_k_df = None
    for wave_filter in _build_wave_filters(num_query_block_pairs / num_queries):
        if top_k_df is None:
            wave_queries = queries.filter(wave_filter).withColumn(
                "floor", F.lit(-math.inf)
            )
        else:
            thresholds = top_k_df.filter(f"rank = {k}").selectExpr(
                "query_id AS id", "score AS floor"
            )
            wave_queries = lookup_join_with_size(
                queries.filter(wave_filter), thresholds, num_queries, "id"
            ).fillna({"floor": -math.inf})
        cogrouped = wave_queries.groupBy(*_BLOCK_KEYS).cogroup(
            vectors.filter(wave_filter).groupBy(*_BLOCK_KEYS)
        )
        scores_df = cogrouped.applyInArrow(score_block, _SCORE_SCHEMA)
        top_k_df = materialize(
            _select_top_k(
                (
                    scores_df
                    if top_k_df is None
                    else scores_df.union(top_k_df.drop("rank"))
                ),
                k,
            )
        )
    return top_k_df


def _partition_into_blocks(
    vectors: DataFrame, queries: DataFrame, block_size: int
) -> tuple[DataFrame, DataFrame, int]:
    """Split segments into blocks, salting vectors by ``down`` and queries by ``across``. Also count query-block pairs.

    Each row gets one salt on its own side and is replicated across every salt of the other side.
    """
    combined_df = vectors.selectExpr("segment", "true AS indexed").union(
        queries.selectExpr("segment", "false")
    )
    agg_exprs = [
        f"ceil(count_if(indexed) / {block_size}) AS down",
        "count_if(NOT indexed) AS asked",
    ]
    segment_sizes = aggregate(combined_df, ["segment"], *agg_exprs)
    segment_sizes, metrics = materialize_with_metrics(
        segment_sizes, materialize, ["sum(asked * down) AS visits"]
    )
    salt_counts = segment_sizes.selectExpr(
        "segment", "down", f"ceil(asked / {block_size}) AS across"
    )
    skewed_segments = LookupTable(salt_counts.filter("down > 1 OR across > 1"))

    def with_block_keys(df: DataFrame, own_salt: str, other_salt: str) -> DataFrame:
        own_salt = f"pmod(xxhash64(id, vector), greatest({own_salt}, 1)) AS {own_salt}"
        other_salt = (
            f"explode(sequence(0L, greatest({other_salt}, 1) - 1)) AS {other_salt}"
        )
        return skewed_segments.join(df).selectExpr(*df.columns, own_salt, other_salt)

    return (
        with_block_keys(vectors, "down", "across"),
        with_block_keys(queries, "across", "down"),
        metrics["visits"],
    )


def _build_wave_filters(blocks_per_query: float) -> list[str]:
    """Build predicates that split blocks into waves of increasing size, starting with a few blocks per query."""
    filters, stride = [], 1
    while stride * WAVE_GROWTH <= blocks_per_query:
        filters.append(
            f"(segment + down) % {stride} = 0 AND (segment + down) % {stride * WAVE_GROWTH} <> 0"
        )
        stride *= WAVE_GROWTH
    return [f"(segment + down) % {stride} = 0", *reversed(filters)]


def _iter_bucket_candidates(
    queries: pa.Table, vectors: pa.Table
) -> Iterator[CandidateGroup]:
    """Yield, for each bucket in a segment, the indices of the queries that probe it and the vectors it contains."""
    query_masks = queries["buckets"].to_numpy()
    vector_masks = vectors["buckets"].to_numpy()
    for bucket in np.unique(vector_masks):
        yield np.flatnonzero(query_masks & bucket), np.flatnonzero(
            vector_masks == bucket
        )


def _select_top_k(scores_df: DataFrame, k: int) -> DataFrame:
    """Keep each query's top ``k``. Dense rank allows deduplication across tables and a group limit before the shuffle."""
    rank_expr = (
        f"dense_rank() {over_clause(['query_id'], 'score DESC, vec_id')} AS rank"
    )
    ranked_df = scores_df.selectExpr("query_id", rank_expr, *scores_df.columns[1:])
    return ranked_df.filter(f"rank <= {k}").dropDuplicates(["query_id", "rank"])
