"""Synthetic players and simple networks, small enough to compute the expected results by hand."""

from collections.abc import Mapping
from datetime import datetime
from pathlib import Path

import numpy as np

from sidelined.columns import COUNT_COLUMNS
from sidelined.models.bundles import FIRST_LAYER_UNITS, Bundle
from sidelined.models.encoding import Encoding
from sidelined.sources.schemas import BUNDLES, INJURIES, PERFORMANCES, PROFILES
from tests.support import write_rows

# Player ID, season, team IDs, goals, assists and days missed by reason. Five rows have a following season.
SEASONS = [
    (1, 2017, [10], 0, 2, {"Calf": 10}),
    (1, 2018, [10, 20], 0, 8, {"Calf": 21}),
    (1, 2019, [20], 50, 5, {"Flu": 7}),
    (1, 2020, [20], 0, 0, {}),
    (2, 2018, [10], 0, 8, {}),
    (2, 2019, [None], 0, 0, {}),
    (3, 2022, [10], 50, 0, {"Flu": 3}),
    (3, 2023, [10], 0, 0, {"Calf": 61}),
]


def make_simple_bundle(
    model_id: int = 1,
    released_at: datetime = datetime(2020, 1, 1),
    extra_log_days: float = 0,
) -> Bundle:
    """Build a model bundle whose logit equals goals and whose log-days equal assists plus ``extra_log_days``."""
    layers = [
        (np.eye(FIRST_LAYER_UNITS, 2), np.zeros(FIRST_LAYER_UNITS)),
        (np.eye(2, FIRST_LAYER_UNITS), np.zeros(2)),
        (np.eye(2), np.array([0, extra_log_days])),
    ]
    return Bundle(
        Encoding(("goals", "assists")),
        layers,
        model_id=model_id,
        released_at=released_at,
    )


def write_tables(
    data_dir: Path, assist_overrides: Mapping[tuple[int, int], int] | None = None
) -> str:
    """Write ``SEASONS``, with any assist overrides applied, and one ``make_simple_bundle`` model to ``data_dir``."""
    tables = {
        PERFORMANCES: [],
        INJURIES: [],
        BUNDLES: [make_simple_bundle().to_record()],
    }
    for player_id, season, teams, goals, default_assists, absences in SEASONS:
        key = {"player_id": player_id, "season_name": str(season)}
        season_counts = {
            "nb_on_pitch": 2,
            "goals": goals,
            "subed_in": 8 - default_assists,
        }
        season_counts["assists"] = (assist_overrides or {}).get(
            (player_id, season), default_assists
        )
        per_team_counts = {
            name: season_counts.get(name, 0) // len(teams) for name in COUNT_COLUMNS
        }
        tables[PERFORMANCES] += [
            {**key, **per_team_counts, "team_id": team} for team in teams
        ]
        tables[INJURIES] += [
            {
                **key,
                "injury_reason": reason,
                "days_missed": days,
                "from_date": f"{season}-09-01",
            }
            for reason, days in absences.items()
        ]
    tables[PROFILES] = [
        {"player_id": player_id, "position": "Attack", "height": 180}
        for player_id in (1, 2, 3)
    ]
    tables[PROFILES][1]["date_of_birth"] = "2000-01-01"
    for table, rows in tables.items():
        write_rows(data_dir / f"{table}.parquet", table, rows)
    return str(data_dir)
