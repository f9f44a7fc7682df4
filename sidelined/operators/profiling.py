"""Descriptive statistics for the source tables and the panel."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from sidelined.columns import (
    COUNT_COLUMNS,
    DAYS_MISSED_COLUMN_BY_GROUP,
    NUMERIC_FEATURES,
    TARGET_COLUMN,
)
from sidelined.functions.calendar import (
    from_epoch_seconds,
    parse_timestamp,
    to_epoch_seconds,
)
from sidelined.functions.sql import literal, over_clause, stack
from sidelined.operators.cleaning import filter_spells_ignoring_dates, study_time_range
from sidelined.operators.moments import compute_moments
from sidelined.operators.panel import LABELLED_CONDITION
from sidelined.operators.prepared import Prepared
from sidelined.operators.quantiles import (
    QUARTILES,
    compute_box_stats,
    describe,
    compute_distribution,
    quantile_expr,
)
from sidelined.operators.shaping import (
    aggregate,
    collect_bounded,
    melt,
    union_all,
    value_counts,
)
from sidelined.rules import DEFAULT_RULES, StudyRules
from sidelined.runtime.intermediates import materialize
from sidelined.sources.schemas import INJURIES, PERFORMANCES, PROFILES
from sidelined.sources.tables import create_small_df

# Columns used in exploratory analysis, which still include nb_in_group.
EDA_COLUMNS = ("nb_in_group", *NUMERIC_FEATURES)

SPELL_DATE_COLUMNS = ("from_date", "end_date")
PROFILE_DATE_COLUMNS = ("date_of_birth",)

ALL_SEASONS = "all"

# Absolute correlation thresholds for flagging a column pair as collinear, and as redundant enough to drop one.
OVERLAP, STRONG_OVERLAP = 0.5, 0.9

MAX_CATEGORIES = 10_000

# A KLL sketch of this size has a rank error of about 0.2 percent.
KLL_SKETCH_SIZE = 1600

# Relative standard error of approximate distinct counts.
DISTINCT_COUNT_ERROR = 0.01


def summarize_numeric_columns(prepared: Prepared) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of numeric source and cleaned spell columns."""
    sources = prepared.sources
    tables = {
        INJURIES: (sources.injuries, ["days_missed", "games_missed"]),
        PROFILES: (sources.profiles, ["height"]),
        PERFORMANCES: (sources.performances, COUNT_COLUMNS),
        "clean_injuries": (prepared.spells, ["season_id", "days_missed"]),
    }
    long_df = union_all(
        melt(df, [f"{literal(name)} AS source"], columns)
        for name, (df, columns) in tables.items()
    )
    expected_keys = [
        (name, column) for name, (_, columns) in tables.items() for column in columns
    ]
    return _with_empty_groups(
        describe(long_df, ["source", "column_name"]),
        ["source", "column_name"],
        expected_keys,
    )


def count_date_strings(injuries: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each date column's distinct strings with their ``row_count`` and parsed timestamp (null if invalid)."""
    date_strings_df = union_all(
        df.selectExpr(
            stack(
                [(literal(name), name) for name in columns],
                ["column_name", "date_text"],
            )
        )
        for df, columns in [
            (injuries, SPELL_DATE_COLUMNS),
            (profiles, PROFILE_DATE_COLUMNS),
        ]
    )
    return value_counts(date_strings_df, "date_text", ["column_name"]).selectExpr(
        "column_name",
        "date_text",
        f"{parse_timestamp('date_text')} AS parsed",
        "row_count",
    )


def summarize_date_columns(injuries: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute count, mean, min, max and exact quartiles of each date column, rounded down to whole seconds."""
    epoch_counts_df = count_date_strings(injuries, profiles).selectExpr(
        "*", f"{to_epoch_seconds('parsed')} AS value"
    )
    summary_df = _summarize_timestamps(epoch_counts_df, ["column_name"])
    return _with_empty_groups(
        summary_df,
        ["column_name"],
        [(name,) for name in (*SPELL_DATE_COLUMNS, *PROFILE_DATE_COLUMNS)],
    )


def summarize_spell_dates_by_season(
    injuries: DataFrame, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize the dates of spells that reach the date filter, per season and overall.

    Returns the ``summarize_date_columns`` statistics plus counts of out-of-range and off-season dates. The spells are
    scanned once to count each timestamp, and all statistics are derived from those counts.
    """
    date_exprs = [(literal(name), parse_timestamp(name)) for name in SPELL_DATE_COLUMNS]
    long_df = filter_spells_ignoring_dates(injuries, rules).selectExpr(
        "season_id", stack(date_exprs, ["column_name", "moment"])
    )
    counts_df = materialize(
        aggregate(long_df, long_df.columns, "count(*) AS row_count")
    ).selectExpr(
        "*",
        f"{to_epoch_seconds('moment')} AS value",
        f"explode(array(format_string('%04d', season_id), {literal(ALL_SEASONS)})) AS season",
    )

    group_cols, (earliest, latest) = ["column_name", "season"], study_time_range(rules)
    anomaly_checks = {
        "before_range": f"moment < {literal(earliest)}",
        "after_range": f"moment > {literal(latest)}",
        "off_season": "year(moment) - season_id NOT IN (0, 1)",
    }
    agg_exprs = [
        f"sum(IF({condition}, row_count, 0)) AS {name}"
        for name, condition in anomaly_checks.items()
    ]
    anomaly_counts_df = aggregate(
        counts_df, group_cols, "sum(row_count) AS spells", *agg_exprs
    )
    overall_keys = [(name, ALL_SEASONS) for name in SPELL_DATE_COLUMNS]
    report_df = (
        create_small_df(
            injuries.sparkSession, overall_keys, "column_name string, season string"
        )
        .join(anomaly_counts_df, group_cols, "full")
        .join(_summarize_timestamps(counts_df, group_cols), group_cols, "left")
    )
    return report_df.fillna(0, ["spells", "n", *anomaly_checks]).selectExpr(
        f"* EXCEPT ({', '.join(anomaly_checks)})", *anomaly_checks
    )


def _summarize_timestamps(
    epoch_counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Summarize timestamps per non-empty group, given a ``value`` in epoch seconds and its ``row_count``."""
    # A decimal sum and integer floor division keep the mean exact for any number of rows.
    sum_expr = "sum(CAST(value AS DECIMAL(13, 0)) * row_count)"
    stat_exprs = {
        "mean": f"({sum_expr} - pmod({sum_expr}, sum(row_count))) DIV sum(row_count)",
        "earliest": "min(value)",
        **{name: quantile_expr(quantile) for name, quantile in QUARTILES.items()},
        "latest": "max(value)",
    }
    return aggregate(
        compute_distribution(epoch_counts_df, group_cols, weight="row_count"),
        group_cols,
        "sum(row_count) AS n",
        *(f"{from_epoch_seconds(expr)} AS {name}" for name, expr in stat_exprs.items()),
    )


def _with_empty_groups(
    summary_df: DataFrame,
    group_cols: list[str],
    expected_keys: Sequence[tuple[str, ...]],
) -> DataFrame:
    """Return one row per expected group, filling missing groups with ``n`` = 0 and null statistics."""
    expected_df = create_small_df(
        summary_df.sparkSession,
        expected_keys,
        ", ".join(f"{name} string" for name in group_cols),
    )
    return expected_df.join(summary_df, group_cols, "left").fillna(0, ["n"])


def count_rows_per_season(prepared: Prepared) -> DataFrame:
    """Count cleaned, panel and labelled rows per season, ordered by season."""
    flags_df = union_all(
        [
            prepared.appearances.selectExpr("season_id", "true AS performance_rows"),
            prepared.spells.selectExpr("season_id", "true AS injury_rows"),
            prepared.panel.rows.selectExpr(
                "season_id",
                "true AS panel_rows",
                f"{LABELLED_CONDITION} AS labelled_rows",
            ),
        ]
    )
    count_exprs = [
        f"count_if({name}) AS {name}"
        for name in flags_df.columns
        if name != "season_id"
    ]
    return aggregate(flags_df, ["season_id"], *count_exprs).orderBy("season_id")


def compute_value_shares(df: DataFrame, column: str) -> DataFrame:
    """Compute ``row_count``, ``share`` and ``place`` (by descending count) per value of a low-cardinality column."""
    counts = collect_bounded(
        value_counts(df, column), MAX_CATEGORIES, f"values of {column}"
    )
    total = sum(count for _, count in counts)
    ranked = sorted(counts, key=lambda row: (-row[1], row[0]))
    shares = [
        (value, count, count / total, rank)
        for rank, (value, count) in enumerate(ranked, start=1)
    ]
    schema = (
        f"{column} {dict(df.dtypes)[column]}, row_count bigint, share double, place int"
    )
    return create_small_df(df.sparkSession, shares, schema)


def compute_injury_group_shares(spells: DataFrame) -> DataFrame:
    """Rank injury groups by their share of spells."""
    return compute_value_shares(spells, "injury_group").withColumnRenamed(
        "row_count", "spells"
    )


def compute_zero_target_share(labelled_df: DataFrame) -> DataFrame:
    """Compute the count and share of rows with a zero and a nonzero target."""
    return compute_value_shares(
        labelled_df.selectExpr("int(next_season_days <> 0) AS nonzero"), "nonzero"
    ).drop("place")


class Correlations:
    """Pairwise Pearson correlations, computed in a single pass. ``r`` is null if either column is constant."""

    def __init__(
        self, df: DataFrame, columns: Sequence[str] = (*EDA_COLUMNS, TARGET_COLUMN)
    ):
        moments = compute_moments(df, columns)
        matrix = (
            np.full((len(columns),) * 2, np.nan)
            if moments is None
            else moments.correlation()
        )
        self._spark = df.sparkSession
        self._pairs = [
            (a, b, None if math.isnan(r) else r)
            for a, matrix_row in zip(columns, matrix.tolist())
            for b, r in zip(columns, matrix_row)
        ]

    def matrix(self) -> DataFrame:
        """Return the correlation matrix in long format, with one row per ordered column pair."""
        return create_small_df(
            self._spark, self._pairs, "column_a string, column_b string, r double"
        )

    def ranked_against(self, target: str = TARGET_COLUMN) -> DataFrame:
        """Rank columns by descending correlation with ``target``, nulls last. ``place`` holds the rank."""
        ranked = sorted(
            (math.inf if r is None else -r, a, r)
            for a, b, r in self._pairs
            if b == target
        )
        rows = [(name, r, rank) for rank, (_, name, r) in enumerate(ranked, start=1)]
        return create_small_df(
            self._spark, rows, "column_name string, r double, place int"
        )

    def overlapping(self, target: str = TARGET_COLUMN) -> DataFrame:
        """Return collinear column pairs, excluding the target."""
        pairs_df = self.matrix().filter(
            f"column_a < column_b AND {literal(target)} NOT IN (column_a, column_b)"
        )
        return pairs_df.filter(f"abs(r) >= {OVERLAP}").selectExpr(
            "*", f"abs(r) >= {STRONG_OVERLAP} AS strong"
        )


def compute_target_box_stats(labelled_df: DataFrame) -> DataFrame:
    """Compute box plot statistics of the log target per position group."""
    return compute_box_stats(
        labelled_df.selectExpr("position_group", f"{TARGET_COLUMN} AS value"),
        ["position_group"],
    )


def compute_feature_box_stats(labelled_df: DataFrame) -> DataFrame:
    """Compute box plot statistics of each EDA column per target value."""
    return compute_box_stats(
        melt(labelled_df, ["next_season_days"], EDA_COLUMNS),
        ["column_name", "next_season_days"],
    )


def compute_recurrence_rates(panel_df: DataFrame) -> DataFrame:
    """Compute next-season absence and recurrence rates per injury group, for rows with and without that injury."""
    injury_flags_expr = f"array({', '.join(f'{column} > 0' for column in DAYS_MISSED_COLUMN_BY_GROUP.values())})"
    next_flags_expr = (
        f"lead({injury_flags_expr}) {over_clause(['player_id'], 'season_id')}"
    )
    flags_df = panel_df.selectExpr(
        "*", f"{injury_flags_expr} AS now", f"{next_flags_expr} AS later"
    ).filter(LABELLED_CONDITION)
    stack_rows = [
        (literal(group), f"now[{index}]", f"later[{index}]")
        for index, group in enumerate(DAYS_MISSED_COLUMN_BY_GROUP)
    ]
    return aggregate(
        flags_df.selectExpr(
            "next_season_days",
            stack(stack_rows, ["injury_group", "had_injury", "recurred"]),
        ),
        ["injury_group", "had_injury"],
        "count(*) AS n",
        "count_if(next_season_days > 0) / count(*) AS any_next_share",
        "count_if(recurred) / count(*) AS same_next_share",
        "avg(next_season_days) AS mean_next_days",
    )


def estimate_quartiles(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Estimate each column's quartiles per group in one pass, using mergeable sketches to avoid shuffling rows."""
    sketch_exprs = [
        (literal(name), f"kll_sketch_agg_double(double({name}), {KLL_SKETCH_SIZE})")
        for name in columns
    ]
    sketches_df = aggregate(
        df, [group_col], "count(*) AS n", stack(sketch_exprs, ["feature", "sketch"])
    )
    quartiles_expr = "kll_sketch_get_quantile_double(sketch, array(0.25D, 0.5D, 0.75D))"
    return sketches_df.selectExpr(
        "*", f"posexplode({quartiles_expr}) AS (position, estimate)"
    ).selectExpr(
        group_col, "feature", "25 * (position + 1) AS percentile", "n", "estimate"
    )


def estimate_player_counts(appearances: DataFrame, spells: DataFrame) -> DataFrame:
    """Estimate distinct active and injured players per season using HyperLogLog."""
    players_df = appearances.selectExpr(
        "season_id", "player_id", "true AS played"
    ).unionByName(spells.selectExpr("season_id", "player_id", "false AS played"))
    distinct_count_expr = (
        f"approx_count_distinct(player_id, {DISTINCT_COUNT_ERROR}) AS players"
    )
    return aggregate(
        aggregate(players_df, ["season_id", "played"], distinct_count_expr),
        ["season_id"],
        "sum(IF(played, players, 0)) AS active_players",
        "sum(IF(played, 0, players)) AS injured_players",
    )
