"""Aggregate a table into one model-sized value with NumPy, using a tree reduction of per-partition summaries."""

import gc
import math
import pickle
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, partial
from operator import itemgetter
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame, Row

from sidelined.runtime.shipping import ship_package

Summary = TypeVar("Summary")
State = TypeVar("State")

# Maximum number of summaries merged by one task or collected to the driver, regardless of the partition count.
FAN_IN = 64

# Once all cores are busy, coalesce up to this many small partitions per task to amortize task startup cost.
MAX_PARTITIONS_PER_TASK = 8

_SUMMARY_SCHEMA = "part bigint, summary binary"


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array. Null elements become NaN."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def fold_partitions(
    df: DataFrame,
    summarize: Callable[[Iterator[pa.RecordBatch], int], Summary | None],
    merge: Callable[[Sequence[Summary]], Summary],
) -> Summary | None:
    """Summarize each partition and merge the summaries in partition order. Return None for an empty table.

    The fixed order keeps floating-point results deterministic, even after task retries. ``summarize`` receives a
    partition's batches and index, and returns None for an empty partition.
    """
    ship_package(df.sparkSession)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        summary = summarize(batches, partition_id)
        if summary is not None:
            yield from _serialize_summary(partition_id, summary).to_batches()

    def merge_branch(key: tuple[pa.Scalar, ...], branch: pa.Table) -> pa.Table:
        serialized = zip(branch["part"].to_pylist(), branch["summary"].to_pylist())
        return _serialize_summary(
            key[0].as_py(), merge(_deserialize_summaries(serialized))
        )

    summaries = df.mapInArrow(summarize_partition, _SUMMARY_SCHEMA)
    num_partitions = df.rdd.getNumPartitions()
    while num_partitions > FAN_IN:
        branches = summaries.selectExpr("*", f"part DIV {FAN_IN} AS branch").groupBy(
            "branch"
        )
        summaries = branches.applyInArrow(merge_branch, _SUMMARY_SCHEMA)
        num_partitions = math.ceil(num_partitions / FAN_IN)
    collected = _deserialize_summaries(summaries.collect())
    return merge(collected) if collected else None


def fold_on_executors(
    rdd: RDD,
    summarize: Callable[[Iterator, int], Summary | None],
    merge: Callable[[Sequence[Summary]], Summary],
    finalize: Callable[[Summary], State] = lambda summary: summary,
    max_unmerged: int = 1,
) -> State | None:
    """Aggregate an RDD like ``fold_partitions``, with less overhead for passes that run thousands of times.

    This skips query planning, merges on the executors and collects only the result of ``finalize``. That requires a
    second stage, so with at most ``max_unmerged`` partitions the summaries are merged on the driver instead.
    """

    def summarize_partition(partition_id: int, entries: Iterator) -> Iterator[tuple]:
        _freeze_gc()
        summary = summarize(entries, partition_id)
        if summary is not None:
            yield partition_id // FAN_IN, (partition_id, summary)

    summaries = rdd.mapPartitionsWithIndex(summarize_partition)
    num_partitions = rdd.getNumPartitions()
    if 1 < num_partitions <= min(max_unmerged, FAN_IN):
        serialized = summaries.map(
            lambda entry: zlib.compress(pickle.dumps(entry), 1)
        ).collect()
        entries = [pickle.loads(zlib.decompress(entry)) for entry in serialized]
        return finalize(merge(_sort_by_partition(entries))) if entries else None
    while num_partitions > 1:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        summaries = summaries.partitionBy(num_partitions, int).mapPartitions(
            partial(_merge_branch, merge, FAN_IN)
        )
    collected = summaries.map(
        lambda entry: finalize(*_sort_by_partition([entry]))
    ).collect()
    summaries.cleanShuffleDependencies()
    return collected[0] if collected else None


def fold_sequentially(
    steps: Sequence[tuple[DataFrame, Callable[[State, Row], Summary]]],
    initial_state: State,
    merge: Callable[[Sequence[Summary]], Summary],
    update_state: Callable[[State, Summary], State],
) -> State:
    """Update a model-sized state over a sequence of tables and collect only the final state.

    Each step pairs a table with a function that summarizes one row given the current state. The table must have at
    most one row per partition, with the partition index in ``part``. Summaries are merged as in ``fold_partitions``
    and passed to ``update_state``. The new state is shuffled to the next step's tasks, so the amount of data
    collected to the driver is independent of the size and number of tables.
    """
    spark = steps[0][0].sparkSession
    ship_package(spark)

    def summarize_row(summarize: Callable[[State, Row], Summary], pair: tuple) -> tuple:
        (_, (_, state)), row = pair
        return row.part // FAN_IN, (row.part, summarize(state, row))

    def compute_next_state(entries: Iterator[tuple]) -> Iterator[tuple]:
        state, *summaries = _sort_by_partition(entries)
        yield 0, (-1, update_state(state, merge(summaries)) if summaries else state)

    # Entries are (branch, (partition_id, value)). The state uses partition ID -1 so it sorts before all summaries.
    state_rdd = spark.sparkContext.parallelize(
        [(0, (-1, initial_state))], 1
    ).partitionBy(1, int)
    for df, summarize in steps:
        num_partitions = df.rdd.getNumPartitions()
        num_tasks = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(num_partitions / MAX_PARTITIONS_PER_TASK),
        )
        summaries = state_rdd.cartesian(df.rdd.coalesce(num_tasks)).map(
            partial(summarize_row, summarize)
        )
        while (num_partitions := math.ceil(num_partitions / FAN_IN)) > 1:
            summaries = summaries.partitionBy(num_partitions, int).mapPartitions(
                partial(_merge_branch, merge, FAN_IN)
            )
        state_rdd = (
            summaries.partitionBy(1, int)
            .union(state_rdd)
            .coalesce(1)
            .mapPartitions(compute_next_state)
            .partitionBy(1, int)
        )
    [final_state] = _sort_by_partition(state_rdd.collect())
    state_rdd.cleanShuffleDependencies()
    return final_state


@cache
def _freeze_gc() -> None:
    """Exclude existing objects from the worker's per-task GC, as rescanning modules takes longer than a short task."""
    gc.collect()
    gc.freeze()


def _merge_branch(
    merge: Callable[[Sequence], object], fan_in: int, entries: Iterator[tuple]
) -> Iterator[tuple]:
    if entries := list(entries):
        branch = entries[0][0]
        yield branch // fan_in, (branch, merge(_sort_by_partition(entries)))


def _sort_by_partition(entries: Iterable[tuple]) -> list:
    return [
        value
        for _, value in sorted(
            (indexed_value for _, indexed_value in entries), key=itemgetter(0)
        )
    ]


def _serialize_summary(partition_id: int, summary: object) -> pa.Table:
    return pa.table({"part": [partition_id], "summary": [pickle.dumps(summary)]})


def _deserialize_summaries(serialized: Iterable[tuple[int, bytes]]) -> list:
    return [pickle.loads(summary) for _, summary in sorted(serialized)]
