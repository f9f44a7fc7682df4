"""Helpers for reading file streams and starting streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sidelined.sources.schemas import SCHEMAS, to_ddl


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a file stream.

    Attributes:
        interval: Processing-time trigger interval, such as ``"1 minute"``. If unset, the query processes all
            available files and stops, which suits scheduled runs.
        files_per_batch: Maximum number of files per micro-batch, so a backlog is processed in bounded batches.
    """

    interval: str | None = None
    files_per_batch: int = 1000


AVAILABLE_NOW = TriggerConfig()


def read_file_stream(
    spark: SparkSession, input_dir: str, table: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Stream Parquet files from a directory using the table's declared schema."""
    reader = spark.readStream.schema(to_ddl(SCHEMAS[table])).option(
        "maxFilesPerTrigger", trigger_config.files_per_batch
    )
    return reader.parquet(input_dir)


def start(
    writer: DataStreamWriter,
    output_dir: str,
    job_name: str,
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Start a streaming query that checkpoints under the output directory."""
    configured_writer = (
        writer.trigger(processingTime=trigger_config.interval)
        if trigger_config.interval
        else writer.trigger(availableNow=True)
    )
    return configured_writer.option(
        "checkpointLocation", f"{output_dir}/progress/{job_name}"
    ).start()


def start_foreach_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    job_name: str,
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch's new or updated rows and its batch ID."""
    return start(
        df.writeStream.outputMode("update").foreachBatch(process_batch),
        output_dir,
        job_name,
        trigger_config,
    )
