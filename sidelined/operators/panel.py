"""Build the panel from the three source tables, with one labelled row per player and season."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from sidelined.columns import (
    COUNT_COLUMNS,
    DAYS_MISSED_COLUMNS,
    KEY_COLUMNS,
    PANEL_COLUMNS,
    SEASON_COLUMNS,
    TARGET_COLUMN,
)
from sidelined.functions.calendar import age_in_season
from sidelined.functions.categories import temporal_split
from sidelined.functions.sql import is_in, literal, over_clause
from sidelined.operators.imputation import Medians, materialize_with_medians
from sidelined.operators.totals import day_limit_exprs
from sidelined.rules import DEFAULT_RULES, StudyRules

# Columns selected after joining a player-season to its profile.
SEASON_PROFILE_COLUMNS = (
    "position_group",
    "height",
    f"{age_in_season('season_id', 'date_of_birth')} AS age",
)
WORKLOAD_PROFILE_COLUMNS = (*KEY_COLUMNS, *COUNT_COLUMNS, *SEASON_PROFILE_COLUMNS)

# A panel row has a valid label if the next consecutive season exists and log1p(next_season_days) is defined.
LABELLED_CONDITION = "(has_next_season AND next_season_days > -1)"


def with_profile(workload: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add position group, height and age to season totals. Each player has few seasons, so the join is not skewed."""
    return workload.join(profiles, "player_id", "left").selectExpr(
        *WORKLOAD_PROFILE_COLUMNS
    )


def build_candidate_seasons(
    workload: DataFrame,
    absence: DataFrame,
    profiles: DataFrame,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Return every played season with the panel columns and a ``within_limit`` flag, before filtering or imputation.

    Workload and absence are co-partitioned after aggregation, so their join needs no shuffle, and the window reuses
    the shuffle from the profile join. Applying ``lead`` before imputation is safe because imputation keeps or drops
    all of a player's rows together.
    """
    joined_df = workload.join(absence, list(KEY_COLUMNS), "left").join(
        profiles, "player_id", "left"
    )
    total_expr = " + ".join(DAYS_MISSED_COLUMNS)
    seasons = joined_df.selectExpr(
        *WORKLOAD_PROFILE_COLUMNS, *day_limit_exprs(rules)
    ).selectExpr(
        "*",
        f"{total_expr} AS total_days_missed",
        f"{total_expr} <= {literal(rules.day_limit)} AS within_limit",
    )
    player_window = over_clause(["player_id", "within_limit"], "season_id")
    return seasons.selectExpr(
        "*",
        f"lead(season_id) {player_window} <=> season_id + 1 AS has_next_season",
        f"lead(total_days_missed) {player_window} AS next_season_days",
    )


@dataclass(frozen=True)
class Candidates:
    """Candidate seasons and their medians, from which the panel and the dropped-row reports are derived."""

    rows: DataFrame
    medians: Medians

    @classmethod
    def build(
        cls,
        workload: DataFrame,
        absence: DataFrame,
        profiles: DataFrame,
        rules: StudyRules = DEFAULT_RULES,
    ) -> "Candidates":
        """Build candidates from season workload totals, absence totals and valid profiles, scanning each once."""
        return cls(
            *materialize_with_medians(
                build_candidate_seasons(workload, absence, profiles, rules)
            )
        )

    def panel_rows(self) -> DataFrame:
        """Return candidates with a usable profile and total days missed within the limit, with nulls imputed."""
        return self.medians.fill(self.rows.filter("within_limit")).selectExpr(
            *PANEL_COLUMNS
        )


@dataclass(frozen=True)
class Panel:
    """One row per player and season, labelled or not. The rows are materialized, so repeated scans are cheap."""

    rows: DataFrame
    rules: StudyRules = DEFAULT_RULES

    @cached_property
    def labelled(self) -> DataFrame:
        """The rows with a valid next-season label, including the log target and ``split`` columns."""
        return self.rows.filter(LABELLED_CONDITION).selectExpr(
            *SEASON_COLUMNS,
            "next_season_days",
            f"log1p(next_season_days) AS {TARGET_COLUMN}",
            f"{temporal_split('season_id', self.rules)} AS split",
        )

    def split(self, *names: str) -> DataFrame:
        """Return the labelled rows in any of the named splits."""
        return self.labelled.filter(is_in("split", names))
