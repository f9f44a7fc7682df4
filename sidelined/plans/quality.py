"""Jobs that report source data quality and the data dropped during cleaning."""

from pyspark.sql import DataFrame, SparkSession

from sidelined.functions.categories import position_group
from sidelined.functions.sql import literal
from sidelined.operators import audits, cleaning, profiling
from sidelined.operators.keywords import with_rule_group
from sidelined.operators.prepared import Prepared
from sidelined.operators.shaping import aggregate, union_all, value_counts
from sidelined.rules import DEFAULT_RULES, StudyRules
from sidelined.sources.schemas import INJURIES, KEYWORD_RULES, PERFORMANCES, PROFILES
from sidelined.sources.tables import Sources, read_table


def validate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each data quality check. The job fails if a required column is missing."""
    return audits.source_checks(Sources.read(spark, data_dir))


def normalize_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct season name in the two fact tables with its parsed start year and row count."""
    season_names_df = union_all(
        read_table(spark, data_dir, table).selectExpr(
            f"{literal(table)} AS table_name", "season_name"
        )
        for table in (INJURIES, PERFORMANCES)
    )
    season_counts_df = cleaning.with_season_id(
        value_counts(season_names_df, "season_name", ["table_name"])
    )
    return season_counts_df.selectExpr(
        "table_name", "season_name", "season_id", "row_count"
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct date string in spells and profiles with its parsed timestamp, or null if parsing fails."""
    return profiling.count_date_strings(
        read_table(spark, data_dir, INJURIES), read_table(spark, data_dir, PROFILES)
    )


def classify_injuries(
    spark: SparkSession, data_dir: str, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """List each distinct free-text injury reason with its injury group and spell count."""
    reasons_df = cleaning.with_injury_group(
        value_counts(read_table(spark, data_dir, INJURIES), "injury_reason"), rules
    )
    return reasons_df.selectExpr(
        "injury_reason", "reason_norm", "injury_group", "row_count AS spells"
    )


def group_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct profile position with its group. The panel excludes players with an unmapped position."""
    positions_df = value_counts(read_table(spark, data_dir, PROFILES), "position")
    return positions_df.selectExpr(
        "position", f"{position_group('position')} AS position_group", "row_count"
    )


def custom_rule_groups(
    spark: SparkSession, data_dir: str, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Cross-tabulate the cleaned spells by built-in injury group and by user-defined keyword rules."""
    spells_df = cleaning.clean_spells(
        read_table(spark, data_dir, INJURIES), rules, keep=["injury_reason"]
    )
    reasons_df = aggregate(
        spells_df,
        ["injury_reason"],
        "count(*) AS spells",
        "sum(days_missed) AS days_missed",
    )
    classified_df = cleaning.with_injury_group(reasons_df, rules)
    return aggregate(
        with_rule_group(
            classified_df, "reason_norm", read_table(spark, data_dir, KEYWORD_RULES)
        ),
        ["injury_group", "rule_group"],
        "sum(spells) AS spells",
        "sum(days_missed) AS days_missed",
    )


def filter_funnel(
    spark: SparkSession, data_dir: str, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Report the input and output row counts of each data preparation filter."""
    return audits.filter_counts(Prepared.read(spark, data_dir, rules))


def lost_injury_days(
    spark: SparkSession, data_dir: str, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile cleaned injury days with the panel per season, reporting days retained and days dropped by rule."""
    return audits.spell_fates(Prepared.read(spark, data_dir, rules))
