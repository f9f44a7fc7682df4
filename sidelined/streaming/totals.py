"""Per-season totals updated incrementally from their fact tables.

Both jobs run the batch operators as streaming aggregations. Rows can arrive years late, so seasons are never finalized
and the state store keeps one small row per player and season.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sidelined.columns import KEY_COLUMNS
from sidelined.operators import cleaning
from sidelined.operators.joins import broadcast_if_small, is_broadcastable
from sidelined.operators.panel import with_profile
from sidelined.operators.totals import (
    any_group_within_limit_expr,
    day_limit_exprs,
    aggregate_season_absence,
    aggregate_season_workload,
)
from sidelined.rules import DEFAULT_RULES, StudyRules
from sidelined.runtime.intermediates import materialize_and_count
from sidelined.sources.batch_tables import KeyedTable
from sidelined.sources.schemas import INJURIES, PERFORMANCES, PROFILES
from sidelined.sources.tables import read_table
from sidelined.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_file_stream,
    start_foreach_batch,
)


def track_absence(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    rules: StudyRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain days missed per player-season and injury group as injury spells arrive.

    The state holds the raw sums and the limit is applied on write, so a total can exceed it and later fall back within it.
    """
    table = get_absence_table(spark, output_dir)
    spells = cleaning.clean_spells(
        read_file_stream(spark, input_dir, INJURIES, pace), rules
    )

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        deleted_expr = f"NOT {any_group_within_limit_expr(rules)} AS deleted"
        table.merge(
            batch_df.selectExpr(*KEY_COLUMNS, *day_limit_exprs(rules), deleted_expr),
            batch_id,
        )

    return start_foreach_batch(
        aggregate_season_absence(spells), upsert, output_dir, "absence", pace
    )


def get_absence_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table maintained by ``track_absence``."""
    return KeyedTable(spark, f"{output_dir}/injury_pivot", KEY_COLUMNS)


def track_workload(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    data_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    rules: StudyRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain workload per player-season as performance rows arrive, joined with the profiles in ``data_dir``."""
    table = get_workload_table(spark, output_dir)
    profiles, profile_count = materialize_and_count(
        cleaning.get_valid_profiles(read_table(spark, data_dir, PROFILES), rules)
    )
    appearances = cleaning.appearances(
        read_file_stream(spark, input_dir, PERFORMANCES, pace), rules
    )

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        profile_lookup = broadcast_if_small(profiles, profile_count)
        if not is_broadcastable(profile_count):
            # Filter to this batch's players first to avoid shuffling all profiles in every batch.
            batch_df, row_count = materialize_and_count(batch_df)
            player_ids = broadcast_if_small(batch_df.selectExpr("player_id"), row_count)
            profile_lookup = profiles.join(player_ids, "player_id", "left_semi")
        table.merge(with_profile(batch_df, profile_lookup), batch_id)

    return start_foreach_batch(
        aggregate_season_workload(appearances), upsert, output_dir, "workload", pace
    )


def get_workload_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table maintained by ``track_workload``."""
    return KeyedTable(spark, f"{output_dir}/season_totals", KEY_COLUMNS)
