"""Table names and input schema definitions."""

from collections.abc import Mapping

INJURIES = "player_injuries"
PERFORMANCES = "player_performances"
PROFILES = "player_profiles"
PROFILE_UPDATES = "profile_updates"
DELIVERIES = "csv_files"
REQUESTS = "predict_requests"
FORM_POSTS = "form_posts"
BUNDLES = "model_bundles"
KEYWORD_RULES = "injury_rules"
PANEL = "player_season_panel"

SCHEMAS = {
    INJURIES: {
        "player_id": "bigint",
        "season_name": "string",
        "injury_reason": "string",
        "from_date": "string",
        "end_date": "string",
        "days_missed": "double",
        "games_missed": "bigint",
        "loaded_at": "timestamp_ntz",
    },
    PERFORMANCES: {
        "player_id": "bigint",
        "season_name": "string",
        "competition_id": "string",
        "team_id": "bigint",
        "team_name": "string",
        "nb_in_group": "bigint",
        "nb_on_pitch": "bigint",
        "goals": "double",
        "assists": "bigint",
        "subed_in": "bigint",
        "subed_out": "bigint",
        "yellow_cards": "bigint",
        "red_cards": "bigint",
        "goals_conceded": "bigint",
        "clean_sheets": "bigint",
        "minutes_played": "double",
        "loaded_at": "timestamp_ntz",
    },
    PROFILES: {
        "player_id": "bigint",
        "player_name": "string",
        "date_of_birth": "string",
        "position": "string",
        "height": "double",
        "foot": "string",
        "citizenship": "string",
        "current_team_id": "bigint",
        "remarks": "string",
    },
    PROFILE_UPDATES: {
        "update_id": "bigint",
        "player_id": "bigint",
        "changed_at": "timestamp_ntz",
        "date_of_birth": "string",
        "position": "string",
        "height": "double",
    },
    DELIVERIES: {
        "file_id": "bigint",
        "dataset": "string",
        "delivered_at": "timestamp_ntz",
        "content": "string",
    },
    REQUESTS: {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "player_id": "bigint",
        "body": "string",
    },
    FORM_POSTS: {"post_id": "bigint", "received_at": "timestamp_ntz", "body": "string"},
    BUNDLES: {
        "model_id": "bigint",
        "released_at": "timestamp_ntz",
        "feature_order": "array<string>",
        "encoded_names": "array<string>",
        "input_dim": "int",
        "hidden_dim": "int",
        "reg_weight": "double",
        "w1": "array<array<float>>",
        "b1": "array<float>",
        "w2": "array<array<float>>",
        "b2": "array<float>",
        "w_prob": "array<float>",
        "b_prob": "float",
        "w_days": "array<float>",
        "b_days": "float",
    },
    KEYWORD_RULES: {
        "rule_id": "bigint",
        "priority": "int",
        "keyword": "string",
        "rule_group": "string",
    },
}

# Columns that may be missing from a table, in which case they are filled with nulls. All others are required.
OPTIONAL_COLUMNS = {
    INJURIES: {"games_missed", "loaded_at"},
    PERFORMANCES: {
        "competition_id",
        "team_id",
        "team_name",
        "red_cards",
        "clean_sheets",
        "minutes_played",
        "loaded_at",
    },
    PROFILES: {"player_name", "foot", "citizenship", "current_team_id", "remarks"},
    BUNDLES: {"hidden_dim", "reg_weight"},
}


class SchemaError(ValueError):
    """Raised when an input is missing a required column."""


def get_required_columns(table: str) -> dict[str, str]:
    """Return the names and data types of a table's required columns."""
    optional_columns = OPTIONAL_COLUMNS.get(table, ())
    return {
        name: dtype
        for name, dtype in SCHEMAS[table].items()
        if name not in optional_columns
    }


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and data types as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
