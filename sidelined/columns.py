"""Column groups shared by the tables and models."""

from sidelined.rules import INJURY_GROUPS

KEY_COLUMNS = ("player_id", "season_id")

COUNT_COLUMNS = (
    "nb_in_group",
    "nb_on_pitch",
    "goals",
    "assists",
    "subed_in",
    "subed_out",
    "yellow_cards",
    "goals_conceded",
)
PROFILE_COLUMNS = ("position_group", "height", "age")
DAYS_MISSED_COLUMN_BY_GROUP = {group: f"days_missed_{group}" for group in INJURY_GROUPS}
DAYS_MISSED_COLUMNS = tuple(DAYS_MISSED_COLUMN_BY_GROUP.values())

SEASON_COLUMNS = (
    *KEY_COLUMNS,
    *COUNT_COLUMNS,
    *PROFILE_COLUMNS,
    *DAYS_MISSED_COLUMNS,
    "total_days_missed",
)
PANEL_COLUMNS = (*SEASON_COLUMNS, "has_next_season", "next_season_days")

# Features in the order stored in model bundles. nb_in_group is excluded as nearly collinear with nb_on_pitch.
NUMERIC_FEATURES = (
    "nb_on_pitch",
    "subed_in",
    "subed_out",
    "goals",
    "assists",
    "yellow_cards",
    "goals_conceded",
    "height",
    "age",
    *DAYS_MISSED_COLUMNS,
    "total_days_missed",
)
CATEGORICAL_FEATURE = "position_group"
FEATURE_COLUMNS = (*NUMERIC_FEATURES, CATEGORICAL_FEATURE)

TARGET_COLUMN = "log_next_season_days"
