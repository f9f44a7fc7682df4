"""Exploratory data analysis jobs, run before model training."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sidelined.columns import KEY_COLUMNS, NUMERIC_FEATURES
from sidelined.functions.sql import literal
from sidelined.operators import audits, cleaning, profiling
from sidelined.operators.prepared import Prepared, read_panel
from sidelined.operators.previews import preview_cells
from sidelined.operators.shaping import aggregate, union_all
from sidelined.plans.preparation import (
    clean_injuries,
    clean_performances,
    injury_pivot,
    join_profile,
)
from sidelined.rules import DEFAULT_RULES, StudyRules
from sidelined.runtime.concurrency import parallel_map
from sidelined.runtime.folders import resolve_output_dir
from sidelined.sources.schemas import INJURIES, PANEL, PROFILES
from sidelined.sources.tables import (
    Sources,
    overwrite_table,
    read_table,
    create_small_df,
)


def exploration_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the exploratory reports as a directory of summary tables and return their row and column counts."""
    prepared = Prepared(Sources.read(spark, data_dir), rules, store_spells=True)
    return write_reports(prepared, resolve_output_dir(spark, output_dir, data_dir))


def write_reports(prepared: Prepared, output_dir: str) -> DataFrame:
    """Overwrite the reports in parallel from a shared panel and return the written tables' row and column counts."""
    sources = prepared.sources
    labelled_df = prepared.panel.labelled
    correlations = profiling.Correlations(labelled_df)
    report_builders: dict[str, Callable[[], DataFrame]] = {
        "describe_numbers": lambda: profiling.summarize_numeric_columns(prepared),
        "describe_dates": lambda: profiling.summarize_date_columns(
            sources.injuries, sources.profiles
        ),
        "box_stats_by_target": lambda: profiling.compute_feature_box_stats(labelled_df),
        "box_stats_by_position": lambda: profiling.compute_target_box_stats(
            labelled_df
        ),
        "filter_funnel": lambda: audits.filter_counts(prepared),
        "null_counts": lambda: _count_missing_values(prepared),
        "season_counts": lambda: profiling.count_rows_per_season(prepared),
        "injury_group_shares": lambda: profiling.compute_injury_group_shares(
            prepared.spells
        ),
        "zero_inflation": lambda: profiling.compute_zero_target_share(labelled_df),
        "corr_matrix": correlations.matrix,
        "target_corr": correlations.ranked_against,
    }

    def write_report(name: str) -> tuple[str, int, int]:
        written_df = overwrite_table(report_builders[name](), output_dir, name)
        return name, written_df.count(), len(written_df.columns)

    spark = labelled_df.sparkSession
    return create_small_df(
        spark,
        parallel_map(spark, write_report, report_builders),
        "report string, row_count bigint, column_count int",
    )


def describe_numbers(
    spark: SparkSession, data_dir: str, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of the numeric source columns."""
    return profiling.summarize_numeric_columns(Prepared.read(spark, data_dir, rules))


def describe_dates(
    spark: SparkSession,
    data_dir: str,
    spells: str = "all",
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Summarize the date columns to detect out-of-range spell dates and birth dates.

    Set ``spells`` to ``in_study`` to include only spells that pass the day limit and the season filter. This reveals
    spells dated far from their season.
    """
    injuries_df = read_table(spark, data_dir, INJURIES)
    spells_df = _select_table(
        {
            "all": injuries_df,
            "in_study": cleaning.filter_spells_ignoring_dates(injuries_df, rules),
        },
        spells,
    )
    return profiling.summarize_date_columns(
        spells_df, read_table(spark, data_dir, PROFILES)
    )


def spell_date_audit(
    spark: SparkSession, data_dir: str, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize spell dates per season and overall, counting those outside the study or far from their season."""
    return profiling.summarize_spell_dates_by_season(
        read_table(spark, data_dir, INJURIES), rules
    )


def _select_table(tables: Mapping[str, DataFrame], name: str) -> DataFrame:
    if name not in tables:
        raise ValueError(f"expected one of {', '.join(tables)}, not {name}")
    return tables[name]


def null_counts(
    spark: SparkSession, data_dir: str, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Count null and NaN values in every column of the source tables and of the panel."""
    return _count_missing_values(Prepared.read(spark, data_dir, rules))


def _count_missing_values(prepared: Prepared) -> DataFrame:
    return audits.missing_values(
        {**prepared.sources.by_name(), PANEL: prepared.panel.rows}
    )


def season_counts(
    spark: SparkSession, data_dir: str, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Count cleaned and labelled rows per season to help choose the split years."""
    return profiling.count_rows_per_season(Prepared.read(spark, data_dir, rules))


def split_summary(
    spark: SparkSession, data_dir: str, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize each split's season range, row count and target to check that the splits are comparable."""
    return aggregate(
        read_panel(spark, data_dir, rules).labelled,
        ["split"],
        "min(season_id) AS first_season",
        "max(season_id) AS last_season",
        "count(*) AS n",
        "count_if(next_season_days > 0) / count(*) AS injured_share",
        "avg(next_season_days) AS mean_next_days",
    )


def injury_group_shares(
    spark: SparkSession, data_dir: str, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Rank the injury groups by their share of all cleaned spells."""
    return profiling.compute_injury_group_shares(clean_injuries(spark, data_dir, rules))


def panel_preview(
    spark: SparkSession,
    data_dir: str,
    row_count: int = 5,
    table: str = PANEL,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the first rows of the panel, sorted by key.

    ``table`` also accepts a source table name, ``clean_injuries``, ``clean_performances`` or ``clean_profiles``.
    Those tables are sorted by all columns.
    """
    if table == PANEL:
        return (
            read_panel(spark, data_dir, rules)
            .rows.orderBy(*KEY_COLUMNS)
            .limit(row_count)
        )
    prepared = Prepared.read(spark, data_dir, rules)
    cleaned_tables = {
        "clean_injuries": prepared.spells,
        "clean_performances": prepared.appearances,
        "clean_profiles": cleaning.get_valid_profiles(prepared.sources.profiles, rules),
    }
    df = _select_table({**prepared.sources.by_name(), **cleaned_tables}, table)
    return df.orderBy(*map(F.asc_nulls_last, df.columns)).limit(row_count)


def stage_previews(
    spark: SparkSession,
    data_dir: str,
    row_count: int = 5,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Preview each raw table and cleaned stage upstream of the panel in long format, with one row per cell."""
    stages = {
        **Sources.read(spark, data_dir).by_name(),
        "clean_injuries": clean_injuries(spark, data_dir, rules),
        "join_profile": join_profile(spark, data_dir, rules),
        "injury_pivot": injury_pivot(spark, data_dir, rules),
    }
    return union_all(
        preview_cells(df, row_count).selectExpr(f"{literal(name)} AS source", "*")
        for name, df in stages.items()
    )


def zero_inflation(
    spark: SparkSession, data_dir: str, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the share of labelled player-seasons with zero days missed in the next season."""
    return profiling.compute_zero_target_share(
        read_panel(spark, data_dir, rules).labelled
    )


def corr_matrix(
    spark: SparkSession, data_dir: str, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the Pearson correlation matrix of the numeric columns and the log target."""
    return profiling.Correlations(read_panel(spark, data_dir, rules).labelled).matrix()


def target_corr(
    spark: SparkSession, data_dir: str, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Rank the numeric columns by their correlation with the log target."""
    return profiling.Correlations(
        read_panel(spark, data_dir, rules).labelled
    ).ranked_against()


def collinear_pairs(
    spark: SparkSession, data_dir: str, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """List highly correlated pairs of numeric columns, where one column could be dropped as redundant."""
    return profiling.Correlations(
        read_panel(spark, data_dir, rules).labelled
    ).overlapping()


def box_stats_by_position(
    spark: SparkSession, data_dir: str, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Compute box plot statistics of the log target for each position group."""
    return profiling.compute_target_box_stats(
        read_panel(spark, data_dir, rules).labelled
    )


def box_stats_by_target(
    spark: SparkSession, data_dir: str, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Compute box plot statistics of every numeric column for each target value."""
    return profiling.compute_feature_box_stats(
        read_panel(spark, data_dir, rules).labelled
    )


def injury_recurrence(
    spark: SparkSession, data_dir: str, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each injury group's next-season rates of any absence and of same-group recurrence."""
    return profiling.compute_recurrence_rates(read_panel(spark, data_dir, rules).rows)


def approx_feature_quartiles(
    spark: SparkSession, data_dir: str, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the quartiles of every numeric feature per position group, for fast profiling of a very large panel."""
    return profiling.estimate_quartiles(
        read_panel(spark, data_dir, rules).rows, "position_group", NUMERIC_FEATURES
    )


def approx_player_counts(
    spark: SparkSession, data_dir: str, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate distinct counts of active and injured players per season to assess source coverage."""
    return profiling.estimate_player_counts(
        clean_performances(spark, data_dir, rules),
        clean_injuries(spark, data_dir, rules),
    )
