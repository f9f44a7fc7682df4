"""Build a copy of the sample tables with additional edge-case rows. All added rows are synthetic."""

import random
from datetime import datetime
from pathlib import Path

from sidelined.columns import COUNT_COLUMNS
from sidelined.sources.schemas import (
    FORM_POSTS,
    INJURIES,
    PERFORMANCES,
    PROFILES,
    REQUESTS,
    SCHEMAS,
)
from tests.support import read_rows, write_rows

NAN = float("nan")
FIXED_TIMESTAMP = datetime(2026, 2, 1)
PLAYER_IDS = range(-40, 0)

SEASONS = [
    None,
    "",
    "17/18",
    " 2018 /19\n",
    "19/ 2020",
    "\x852020",
    "21",
    "2022/1999",
    "23/24",
    "1999",
    "26",
    "2O21",
]
DATES = [
    None,
    "",
    "2018-11-04 00:30:00",
    "2000-01-01",
    " 2025-12-31T00:00:00",
    "2025-12-31 00:00:01",
    "2020-02-29",
    "2021-02-29",
    "1969-12-31 23:59:59",
    "2019-06-01 23:59:60",
    "0000-01-01",
    "2010-05-05",
]
REASONS = [
    None,
    "",
    " ",
    "\u3000CALF\t",
    "Post-op (LEFT)",
    "hip\n",
    "100% Épaule",
    "N/A",
    "x" * 9000 + " heel",
    "c.vid",
]
DAYS = [None, NAN, 0.0, -0.75, -1.0, -30.0, 0.25, 7.0, 12.125, 182.5, 365.0, 365.25]
HEIGHTS = [None, NAN, 0.0, -0.0, -170.0, 180.125, 175.0, 1.8]
POSITIONS = [
    None,
    "Attack",
    "Defender - Sweeper",
    "Goalkeeper",
    "Midfield",
    "Midfield - Left Midfield",
    "Defense",
]
JSON_BODIES = [
    '{"age": 3e1, "age": "28."}',
    '{"goals": "true"} ',
    '{"age": 1}]',
    '{"height": 1e999}',
    '{"age": -0}',
]
FORM_BODIES = [
    "position_group&age=.5e2&age=1",
    "=&&goals",
    "height=1e999",
    "position_group=%41ttack%",
    "%61ge=+3",
]


def write_edge_case_dataset(data_dir: str, output_dir: Path) -> None:
    """Write the sample tables with added edge-case rows and a skewed player ID that has a third of each fact table."""
    choice = random.Random(5).choice
    tables = {table: read_rows(data_dir, table) for table in SCHEMAS}

    def make_performance_row(player_id):
        counts = {name: choice([None, -2, 0, 1, 30, 30]) for name in COUNT_COLUMNS} | {
            "goals": choice([None, NAN, 0.5, -1.0])
        }
        return {
            "player_id": player_id,
            "season_name": choice(SEASONS),
            "team_id": choice([None, 1, 2]),
            **counts,
        }

    def make_injury_row(player_id):
        string_fields = {
            "injury_reason": choice(REASONS),
            "from_date": choice(DATES),
            "end_date": choice(DATES),
        }
        return {
            "player_id": player_id,
            "season_name": choice(SEASONS),
            "days_missed": choice(DAYS),
            **string_fields,
        }

    for table, make_row in {
        PERFORMANCES: make_performance_row,
        INJURIES: make_injury_row,
    }.items():
        tables[table] += [
            {**make_row(choice([None, *PLAYER_IDS])), "loaded_at": FIXED_TIMESTAMP}
            for _ in range(1500)
        ]
        tables[table] += [
            {**make_row(0), "loaded_at": FIXED_TIMESTAMP}
            for _ in range(len(tables[table]) // 2)
        ]
    tables[PROFILES] += [{}, *[{"player_id": 0, "position": "Attack"}] * 100] + [
        {
            "player_id": player_id,
            "date_of_birth": choice(DATES),
            "position": choice(POSITIONS),
            "height": choice(HEIGHTS),
        }
        for player_id in [*PLAYER_IDS, *PLAYER_IDS[:5]]
    ]
    for table, key_column, bodies in [
        (REQUESTS, "request_id", JSON_BODIES),
        (FORM_POSTS, "post_id", FORM_BODIES),
    ]:
        tables[table] += 30 * [
            {key_column: -1 - i, "received_at": FIXED_TIMESTAMP, "body": body}
            for i, body in enumerate(bodies)
        ]

    for table, rows in tables.items():
        write_rows(output_dir / f"{table}.parquet", table, rows)
