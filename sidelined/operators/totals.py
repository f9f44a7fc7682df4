"""Totals per player and season. All are additive, so partial aggregation reduces hot player IDs before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sidelined.columns import (
    COUNT_COLUMNS,
    DAYS_MISSED_COLUMN_BY_GROUP,
    DAYS_MISSED_COLUMNS,
    KEY_COLUMNS,
)
from sidelined.functions.sql import literal
from sidelined.operators.shaping import aggregate
from sidelined.rules import DEFAULT_RULES, StudyRules


def aggregate_season_workload(
    appearances: DataFrame, extra_group_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum workload counts across teams and competitions per non-null player and season. Totals can be re-aggregated."""
    sum_exprs = [f"coalesce(sum({name}), 0) AS {name}" for name in COUNT_COLUMNS]
    return aggregate(
        appearances.filter("player_id IS NOT NULL"),
        [*KEY_COLUMNS, *extra_group_cols],
        *sum_exprs,
    )


def aggregate_injury_group_days(
    spells: DataFrame, extra_group_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum days missed per non-null player, season and injury group.

    The result can be passed to ``aggregate_season_absence`` in place of spells.
    """
    valid_df = spells.filter("player_id IS NOT NULL")
    return aggregate(
        valid_df,
        [*KEY_COLUMNS, "injury_group", *extra_group_cols],
        "sum(days_missed) AS days_missed",
    )


def aggregate_injury_group_totals(
    spells: DataFrame, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Count spells and sum days missed per player, season and injury group. Null player IDs are grouped together."""
    return aggregate(
        spells,
        [*KEY_COLUMNS, "injury_group"],
        "count(*) AS injuries_count",
        "sum(days_missed) AS total_days_missed",
        f"sum(days_missed) > {literal(rules.day_limit)} AS over_limit",
    )


def aggregate_season_absence(spells: DataFrame) -> DataFrame:
    """Sum days missed per non-null player and season, pivoted to one column per injury group.

    Groups with no spells are null. The day limit is not applied.
    """
    sum_exprs = [
        f"sum(days_missed) FILTER (WHERE injury_group = {literal(group)}) AS {column}"
        for group, column in DAYS_MISSED_COLUMN_BY_GROUP.items()
    ]
    return aggregate(spells.filter("player_id IS NOT NULL"), KEY_COLUMNS, *sum_exprs)


def day_limit_exprs(rules: StudyRules = DEFAULT_RULES) -> list[str]:
    """Build expressions that replace null or over-limit ``aggregate_season_absence`` totals with 0."""
    return [
        f"IF({name} <= {literal(rules.day_limit)}, {name}, 0D) AS {name}"
        for name in DAYS_MISSED_COLUMNS
    ]


def any_group_within_limit_expr(rules: StudyRules = DEFAULT_RULES) -> str:
    """Build a predicate matching ``aggregate_season_absence`` rows with at least one group within the day limit."""
    return f"least({', '.join(DAYS_MISSED_COLUMNS)}) <= {literal(rules.day_limit)}"


def apply_absence_limit(
    absence_df: DataFrame, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Drop rows with no group total within the day limit, then replace null or over-limit totals with 0."""
    return absence_df.filter(any_group_within_limit_expr(rules)).selectExpr(
        *KEY_COLUMNS, *day_limit_exprs(rules)
    )
