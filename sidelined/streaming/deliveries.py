"""Streaming ingestion of CSV deliveries for all three source tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sidelined.operators.joins import broadcast_if_small
from sidelined.runtime.concurrency import parallel_map
from sidelined.runtime.intermediates import materialize, materialize_and_count
from sidelined.sources.batch_tables import BatchTable, KeyedTable
from sidelined.sources.csv_deliveries import (
    get_accepted_records,
    build_ledger_entries,
    parse_mixed_deliveries,
    get_rejected_records,
)
from sidelined.sources.schemas import DELIVERIES
from sidelined.sources.tables import Sources
from sidelined.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_file_stream,
    start_foreach_batch,
)

QUARANTINE = "quarantine"


def ingest_deliveries(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Ingest each delivered file exactly once into the typed tables or the quarantine, and record it in the ledger."""
    process_batch = partial(_ingest_batch, output_dir=output_dir)
    return start_foreach_batch(
        read_file_stream(spark, input_dir, DELIVERIES, pace),
        process_batch,
        output_dir,
        "deliveries",
        pace,
    )


def _ingest_batch(files: DataFrame, batch: int, output_dir: str) -> None:
    """Ingest files not recorded in the ledger by an earlier batch. Replaying a batch is idempotent."""
    spark = files.sparkSession
    ledger = get_ledger_table(spark, output_dir)
    new_files_df = files.dropDuplicates(["file_id"])
    if batch > 0:
        file_ids_df, file_count = materialize_and_count(
            files.select("file_id").distinct()
        )
        processed_ids_df = (
            ledger.read(before=batch)
            .select("file_id")
            .join(broadcast_if_small(file_ids_df, file_count), "file_id", "semi")
        )
        new_files_df = new_files_df.join(
            broadcast_if_small(processed_ids_df, file_count), "file_id", "left_anti"
        )

    parsed_df = materialize(parse_mixed_deliveries(new_files_df))
    output_dfs = {
        QUARANTINE: get_rejected_records(parsed_df),
        **{name: get_accepted_records(parsed_df, name) for name in Sources.TABLES},
    }
    parallel_map(
        spark,
        lambda name: get_ingested_table(spark, output_dir, name).write(
            output_dfs[name], batch
        ),
        output_dfs,
    )
    ledger.merge(build_ledger_entries(parsed_df), batch)


def get_ingested_table(spark: SparkSession, output_dir: str, name: str) -> BatchTable:
    """Return a table written by ``ingest_deliveries``: one of the three source tables, or the quarantine."""
    return BatchTable(spark, f"{output_dir}/{name}")


def get_ledger_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the ledger table, which records the load status of every file processed by ``ingest_deliveries``."""
    return KeyedTable(spark, f"{output_dir}/ledger", ["file_id"], insert_only=True)
