"""Data preparation jobs for each stage from the raw tables to the training data."""

from pyspark.sql import DataFrame, SparkSession

from sidelined.columns import KEY_COLUMNS, TARGET_COLUMN
from sidelined.functions.targets import injury_indicator, sample_weight
from sidelined.models.encoding import Encoding
from sidelined.operators import cleaning, totals
from sidelined.operators.episodes import merge_spells
from sidelined.operators.imputation import materialize_with_medians
from sidelined.operators.joins import lookup_join
from sidelined.operators.panel import WORKLOAD_PROFILE_COLUMNS, with_profile
from sidelined.operators.prepared import Prepared, read_panel
from sidelined.plans.ingestion import land_csv_sources
from sidelined.rules import DEFAULT_RULES, StudyRules
from sidelined.runtime.folders import resolve_output_dir
from sidelined.runtime.intermediates import materialize
from sidelined.sources.csv_folders import read_written_csv, write_csv
from sidelined.sources.schemas import INJURIES, PANEL, PERFORMANCES, PROFILES
from sidelined.sources.tables import overwrite_table, read_table


def clean_injuries(
    spark: SparkSession, data_dir: str, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Return valid injury spells in the study period, with season, parsed dates and injury group."""
    return cleaning.clean_spells(read_table(spark, data_dir, INJURIES), rules)


def clean_performances(
    spark: SparkSession, data_dir: str, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Return performance rows in the study period where the player made an appearance."""
    return cleaning.appearances(read_table(spark, data_dir, PERFORMANCES), rules)


def clean_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Deduplicate profiles by player, writing conflicting rows and rows without an ID to ``quarantine``."""
    output_dir = resolve_output_dir(spark, output_dir, data_dir)
    profiles_df = read_table(spark, data_dir, PROFILES)
    validated_df = materialize(cleaning.validate_profiles(profiles_df, rules))
    overwrite_table(
        cleaning.get_quarantined_profiles(profiles_df, validated_df),
        f"{output_dir}/quarantine",
        "untrusted_profiles",
    )
    return validated_df.filter("reject_reason IS NULL").drop("reject_reason")


def join_profile(
    spark: SparkSession, data_dir: str, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Enrich cleaned performance rows with the player's position group, height and age in that season."""
    performances_df = read_table(spark, data_dir, PERFORMANCES)
    profiles_df = cleaning.get_valid_profiles(
        read_table(spark, data_dir, PROFILES), rules
    )
    joined_df = lookup_join(
        cleaning.appearances(performances_df, rules),
        profiles_df,
        "player_id",
        key_source=performances_df,
    )
    return joined_df.selectExpr(*WORKLOAD_PROFILE_COLUMNS)


def season_totals(
    spark: SparkSession, data_dir: str, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate performances across teams and competitions to one row per player-season, with profile columns."""
    profiles_df = cleaning.get_valid_profiles(
        read_table(spark, data_dir, PROFILES), rules
    )
    return with_profile(
        totals.aggregate_season_workload(clean_performances(spark, data_dir, rules)),
        profiles_df,
    )


def injury_totals(
    spark: SparkSession, data_dir: str, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Count spells and sum days per player, season and injury group, flagging totals over the day limit."""
    return totals.aggregate_injury_group_totals(
        clean_injuries(spark, data_dir, rules).filter("player_id IS NOT NULL"), rules
    )


def injury_pivot(
    spark: SparkSession, data_dir: str, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Pivot each player-season's days missed into one column per injury group."""
    return totals.apply_absence_limit(
        totals.aggregate_season_absence(clean_injuries(spark, data_dir, rules)), rules
    )


def absence_episodes(
    spark: SparkSession, data_dir: str, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Merge each player's spells into continuous absences, showing where overlapping spells double-count days."""
    return merge_spells(clean_injuries(spark, data_dir, rules))


def impute_medians(
    spark: SparkSession, data_dir: str, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Impute missing heights with the position group's median and missing ages with the overall median."""
    seasons_df, medians = materialize_with_medians(
        season_totals(spark, data_dir, rules)
    )
    return medians.fill(seasons_df)


def player_season_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Write one row per player-season with workload, profile, days missed by group and next-season days missed.

    To prevent join fan-out from inflating totals, profiles are deduplicated and conflicting ones are dropped before
    the join. ``output_dir`` can then be used as ``data_dir`` for any job that needs only the panel.
    """
    output_dir = resolve_output_dir(spark, output_dir, data_dir)
    return overwrite_table(read_panel(spark, data_dir, rules).rows, output_dir, PANEL)


def export_panel_csv(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the panel from the three CSV directories under ``source_dir`` and overwrite its CSV export."""
    output_dir = resolve_output_dir(spark, output_dir, source_dir)
    panel = Prepared(
        land_csv_sources(spark, source_dir, output_dir, keep_optional=False), rules
    ).panel
    write_csv(panel.rows, output_dir, PANEL)
    return read_written_csv(spark, output_dir, PANEL, panel.rows.schema)


def training_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the labelled rows with their log target, partitioned by split so that each can be read independently."""
    output_dir = resolve_output_dir(spark, output_dir, data_dir)
    return overwrite_table(
        read_panel(spark, data_dir, rules).labelled,
        output_dir,
        "training_table",
        partition_by=["split"],
    )


def encode_features(
    spark: SparkSession, data_dir: str, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Encode each labelled row as a feature vector, with position categories fitted on the training split."""
    panel = read_panel(spark, data_dir, rules)
    return panel.labelled.selectExpr(
        *KEY_COLUMNS,
        "split",
        f"{Encoding.fit(panel.split('train')).vector} AS features",
    )


def full_train_rows(
    spark: SparkSession, data_dir: str, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Return the training and validation rows used to fit the final models, with both targets and sample weights."""
    return (
        read_panel(spark, data_dir, rules)
        .split("train", "val")
        .selectExpr(
            *KEY_COLUMNS,
            "split",
            TARGET_COLUMN,
            f"{injury_indicator(TARGET_COLUMN)} AS any_injury",
            f"{sample_weight(TARGET_COLUMN)} AS sample_weight",
        )
    )
