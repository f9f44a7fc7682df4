"""Streaming upserts of corrections and new players into the profile table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sidelined.operators import cleaning
from sidelined.rules import DEFAULT_RULES, StudyRules
from sidelined.sources.batch_tables import KeyedTable
from sidelined.sources.schemas import PROFILE_UPDATES, PROFILES
from sidelined.sources.tables import read_table
from sidelined.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_file_stream,
    start_foreach_batch,
)

# Micro-batch IDs start at 0, so the initial load sorts before all of them.
_INITIAL_BATCH_ID = -1


def track_profiles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    data_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    rules: StudyRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Upsert incoming updates into a table seeded with the valid profiles in ``data_dir``.

    The latest update per player is retained, even if updates arrive out of order or more than once.
    """
    table = get_profile_table(spark, output_dir)
    if not table.batches():
        valid_profiles = cleaning.get_valid_profiles(
            read_table(spark, data_dir, PROFILES), rules
        )
        null_update_exprs = [
            "bigint(NULL) AS update_id",
            "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
        ]
        table.merge(
            valid_profiles.selectExpr("*", *null_update_exprs), _INITIAL_BATCH_ID
        )

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(cleaning.get_latest_profile_updates(batch_df, rules), batch_id)

    return start_foreach_batch(
        read_file_stream(spark, input_dir, PROFILE_UPDATES, pace),
        upsert,
        output_dir,
        "profiles",
        pace,
    )


def get_profile_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table maintained by ``track_profiles``."""
    return KeyedTable(
        spark, f"{output_dir}/profiles", ["player_id"], cleaning.UPDATE_ORDER_COLUMNS
    )
