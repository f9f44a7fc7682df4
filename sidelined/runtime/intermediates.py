"""Materialize intermediate results to shared storage so they survive executor loss."""

import queue
import threading
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from sidelined.runtime.folders import make_unique_path, get_hadoop_path, get_shared_dir

OBSERVATION_WAIT_SECONDS = 3


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory to avoid recomputation and tolerate executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows in the same pass."""
    materialized_df, metrics = materialize_with_metrics(
        rows, materialize, ["count(*) AS row_count"]
    )
    return materialized_df, metrics["row_count"]


def materialize_as_parquet(
    rows: DataFrame, prefix: str, partition_by: str | None = None
) -> DataFrame:
    """Materialize a wide DataFrame as Parquet so that downstream reads benefit from column pruning.

    The files are private to this run and are deleted when the application exits.
    """
    spark = rows.sparkSession
    path = make_unique_path(spark, prefix)
    rows.write.parquet(path, partitionBy=partition_by)
    fs, hadoop_path = get_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame],
    metric_exprs: Sequence[str],
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute named aggregate metrics in the same pass.

    Spark delivers observed metrics through listener events, which can be dropped under load. If none arrives before
    the timeout, the metrics are computed from the materialized DataFrame.
    """
    observation = Observation()
    metrics_queue = queue.SimpleQueue()
    materialized_df = materialize_fn(
        rows.observe(observation, *map(F.expr, metric_exprs))
    )
    threading.Thread(
        target=lambda: metrics_queue.put(observation.get), daemon=True
    ).start()
    try:
        metrics = metrics_queue.get(timeout=OBSERVATION_WAIT_SECONDS)
    except queue.Empty:
        metrics = None
    return (
        materialized_df,
        metrics or materialized_df.selectExpr(*metric_exprs).first().asDict(),
    )
