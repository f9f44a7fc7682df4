"""Row-level cleaning of the three source tables. The two fact tables may be batch or streaming DataFrames."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from sidelined.columns import COUNT_COLUMNS, KEY_COLUMNS
from sidelined.functions.calendar import (
    normalize_season_name,
    parse_timestamp,
    season_start_year,
)
from sidelined.functions.categories import injury_group, position_group
from sidelined.functions.sql import literal
from sidelined.functions.targets import nan_to_null
from sidelined.functions.text import normalize_text
from sidelined.operators.joins import lookup_join
from sidelined.operators.shaping import (
    aggregate,
    with_column_evaluated_once,
    get_latest_per_key,
)
from sidelined.rules import DEFAULT_RULES, StudyRules

PROFILE_VALUE_COLUMNS = ("date_of_birth", "position_group", "height")

# Sort key for a player's profile updates; the update with the highest values takes precedence.
UPDATE_ORDER_COLUMNS = ("changed_at", "update_id")


def with_season_id(df: DataFrame) -> DataFrame:
    """Add ``season_id``, the start year of ``season_name``, or null if the name cannot be parsed."""
    normalized_df = df.selectExpr(
        "*", f"{normalize_season_name('season_name')} AS _season"
    )
    return with_column_evaluated_once(
        normalized_df, "season_id", season_start_year("_season")
    ).drop("_season")


def with_spell_start(
    injuries_df: DataFrame, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Add the parsed ``season_id`` and ``started_at`` columns required by ``injury_filters``."""
    return with_column_evaluated_once(
        with_season_id(injuries_df),
        "started_at",
        parse_timestamp("from_date", rules.strict_dates),
    )


def with_injury_group(df: DataFrame, rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """Add ``reason_norm`` and ``injury_group``, derived from the free-text ``injury_reason``."""
    normalized_df = df.selectExpr(
        "*", f"{normalize_text('injury_reason')} AS reason_norm"
    )
    return normalized_df.selectExpr(
        "*", f"{injury_group('reason_norm', rules.injury_keywords)} AS injury_group"
    )


def study_time_range(rules: StudyRules = DEFAULT_RULES) -> tuple[datetime, datetime]:
    """Return the earliest and latest spell start timestamps included in the study."""
    return datetime(rules.first_season, 1, 1), datetime(rules.last_season, 12, 31)


def injury_filters(rules: StudyRules = DEFAULT_RULES) -> dict[str, str]:
    """Return the ordered SQL predicates that a spell must satisfy, keyed by name."""
    earliest, latest = study_time_range(rules)
    return {
        "spell_limit": f"days_missed <= {literal(rules.day_limit)}",
        "injury_season": _study_season_filter(rules),
        "injury_date": f"started_at BETWEEN {literal(earliest)} AND {literal(latest)}",
    }


def performance_filters(rules: StudyRules = DEFAULT_RULES) -> dict[str, str]:
    """Return the ordered SQL predicates that a performance row must satisfy, keyed by name."""
    return {
        "performance_season": _study_season_filter(rules),
        "exposure": "nb_on_pitch > 0",
    }


def _study_season_filter(rules: StudyRules) -> str:
    return f"season_id BETWEEN {rules.first_season} AND {rules.last_season}"


def filter_spells_ignoring_dates(
    injuries_df: DataFrame, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Return the raw spells that pass the day limit and season filters, with ``season_id`` added."""
    filters = injury_filters(rules)
    return with_season_id(injuries_df).filter(
        f"{filters['spell_limit']} AND {filters['injury_season']}"
    )


def clean_spells(
    injuries_df: DataFrame, rules: StudyRules = DEFAULT_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Return spells within the study period and day limit, with parsed dates, injury group and the ``keep`` columns."""
    filtered_df = with_spell_start(injuries_df, rules).filter(
        " AND ".join(injury_filters(rules).values())
    )
    return with_injury_group(filtered_df, rules).selectExpr(
        *KEY_COLUMNS,
        "started_at AS from_date",
        f"{parse_timestamp('end_date', rules.strict_dates)} AS end_date",
        "days_missed",
        "injury_group",
        *keep,
    )


def appearances(
    performances_df: DataFrame,
    rules: StudyRules = DEFAULT_RULES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return performance rows in the study period where the player played and so was exposed to injury risk."""
    filtered_df = with_season_id(performances_df).filter(
        " AND ".join(performance_filters(rules).values())
    )
    goals_expr = f"coalesce({nan_to_null('goals')}, 0D) AS goals"
    return filtered_df.selectExpr(
        *KEY_COLUMNS,
        *(goals_expr if name == "goals" else name for name in COUNT_COLUMNS),
        *keep,
    )


def clean_profiles(
    profiles_df: DataFrame, rules: StudyRules = DEFAULT_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Clean the birth date, position group and height of every profile row. A height of 0 is treated as missing."""
    return profiles_df.selectExpr(
        "player_id",
        f"{parse_timestamp('date_of_birth', rules.strict_dates)} AS date_of_birth",
        f"{position_group('position')} AS position_group",
        f"nullif({nan_to_null('height')}, 0D) AS height",
        *keep,
    )


def validate_profiles(
    profiles_df: DataFrame, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per ``player_id`` with its cleaned values and a ``reject_reason``, null for valid profiles.

    A column is consistent for a player if it is null in every row, or non-null in every row with equal min and max.
    This check needs only fixed-size aggregation state per player, regardless of row count.
    """
    is_consistent = " AND ".join(
        f"(count({name}) = 0 OR (count({name}) = count(*) AND min({name}) = max({name})))"
        for name in PROFILE_VALUE_COLUMNS
    )
    return aggregate(
        clean_profiles(profiles_df, rules),
        ["player_id"],
        *(f"min({name}) AS {name}" for name in PROFILE_VALUE_COLUMNS),
        f"CASE WHEN player_id IS NULL THEN 'no_player_id' WHEN NOT ({is_consistent}) THEN 'conflict' END AS reject_reason",
    )


def get_valid_profiles(
    profiles_df: DataFrame, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Return exactly one row per player with consistent profile rows, so joins on ``player_id`` cannot fan out."""
    return (
        validate_profiles(profiles_df, rules)
        .filter("reject_reason IS NULL")
        .drop("reject_reason")
    )


def get_latest_profile_updates(
    updates_df: DataFrame, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Return the latest update per non-null ``player_id``, cleaned, with its ``update_id`` and ``changed_at``."""
    latest_df = get_latest_per_key(
        updates_df.filter("player_id IS NOT NULL"), "player_id", UPDATE_ORDER_COLUMNS
    )
    return clean_profiles(latest_df, rules, keep=["update_id", "changed_at"])


def upsert_profiles(
    valid_profiles_df: DataFrame,
    updates_df: DataFrame,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert each player's latest update into the valid profiles, overwriting all three value columns."""
    latest_df = get_latest_profile_updates(updates_df, rules).selectExpr(
        "player_id", f"({', '.join(PROFILE_VALUE_COLUMNS)}) AS newest"
    )
    value_exprs = (
        f"IF(newest IS NULL, {name}, newest.{name}) AS {name}"
        for name in PROFILE_VALUE_COLUMNS
    )
    return valid_profiles_df.join(latest_df, "player_id", "full").selectExpr(
        "player_id", *value_exprs
    )


def get_quarantined_profiles(
    profiles_df: DataFrame, validation_df: DataFrame
) -> DataFrame:
    """Return the raw rows rejected by ``validate_profiles``, deduplicated, with a ``copies`` count and the reason."""
    conflicts_df = validation_df.filter("reject_reason = 'conflict'").selectExpr(
        "player_id", "reject_reason AS _conflict"
    )
    rejected_df = lookup_join(profiles_df, conflicts_df, "player_id").filter(
        "player_id IS NULL OR _conflict IS NOT NULL"
    )
    reason_expr = "coalesce(_conflict, 'no_player_id') AS reject_reason"
    return aggregate(
        rejected_df, [*profiles_df.columns, reason_expr], "count(*) AS copies"
    )
