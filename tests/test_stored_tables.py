"""Tests for stored table updates: upserts and incremental panel refresh."""

import re
from dataclasses import replace
from datetime import datetime

import pytest

from sidelined.columns import KEY_COLUMNS
from sidelined.operators.prepared import Prepared
from sidelined.plans.refresh import PanelStore, refresh_panel
from sidelined.sources.schemas import INJURIES, PERFORMANCES, PROFILES
from sidelined.sources.tables import Sources, overwrite_table
from tests.support import assert_same_rows, read_rows, make_input_df, to_sorted_tuples

CUTOFF = datetime(2020, 1, 1)


def test_overwrite_preserves_previous_version_on_failure_and_archives_it_on_success(
    spark, tmp_path
):
    overwrite_table(spark.range(1), str(tmp_path), "numbers")
    with pytest.raises(Exception, match="broken"):
        overwrite_table(
            spark.range(2).selectExpr("IF(id = 0, id, raise_error('broken')) AS id"),
            str(tmp_path),
            "numbers",
        )
    assert len(read_rows(tmp_path, "numbers")) == 1

    assert overwrite_table(spark.range(3), str(tmp_path), "numbers").count() == 3
    assert spark.read.parquet(*map(str, tmp_path.glob("_superseded/*"))).count() == 1


def index_by_key(df) -> dict:
    return {
        tuple(row[key] for key in KEY_COLUMNS): row for row in df.toArrow().to_pylist()
    }


def compute_expected_changes(old_panel, new_panel) -> list[tuple]:
    old = index_by_key(old_panel)
    new = index_by_key(new_panel)
    return [
        (
            *key,
            "insert" if key not in old else "delete" if key not in new else "update",
            *(
                snapshot.get(key, {}).get(column)
                for column in ("total_days_missed", "next_season_days")
                for snapshot in (old, new)
            ),
        )
        for key in sorted({*old, *new})
        if old.get(key) != new.get(key)
    ]


@pytest.fixture(scope="module")
def sources(spark, data_dir, panel):
    """Return the sample tables plus two late-arriving injuries that together push an early season over the days-missed limit."""
    target_row = (
        panel.rows.filter("season_id < 2010 AND total_days_missed = 0")
        .orderBy(*KEY_COLUMNS)
        .first()
    )
    base_injury = {
        "player_id": target_row.player_id,
        "season_name": str(target_row.season_id),
        "from_date": "2010-01-01",
    }
    late_injuries = [
        {
            **base_injury,
            "injury_reason": reason,
            "days_missed": 200.0,
            "loaded_at": CUTOFF,
        }
        for reason in ("Flu", "Calf")
    ]
    sample = Sources.read(spark, data_dir)
    return replace(
        sample,
        injuries=sample.injuries.union(make_input_df(spark, INJURIES, late_injuries)),
    )


def test_refresh_propagates_median_and_profile_changes_to_players_without_new_rows(
    spark, tmp_path, either_size
):
    def make_sources(profiles):
        performance_rows = [
            {
                "player_id": player_id,
                "season_name": "2020",
                "nb_on_pitch": 1,
                "loaded_at": datetime(2020, player_id, 1),
            }
            for player_id in range(1, max(profiles) + 1)
        ]
        fields = ("player_id", "position", "height", "date_of_birth")
        profile_rows = [
            dict(zip(fields, (player_id, *values)))
            for player_id, values in profiles.items()
        ]
        tables = {INJURIES: [], PERFORMANCES: performance_rows, PROFILES: profile_rows}
        return Sources(
            *(make_input_df(spark, table, rows) for table, rows in tables.items())
        )

    birth_date = "2000-01-01"
    unchanged_profiles = {
        1: ("Attack", 180.0, birth_date),
        2: ("Attack", None, birth_date),
        3: ("Midfield", 170.0),
        4: ("Goalkeeper", None),
    }
    before = make_sources(
        {
            **unchanged_profiles,
            5: ("Defender", 175.0, birth_date),
            6: ("Midfield", 170.0),
        }
    )
    after = make_sources(
        {
            **unchanged_profiles,
            6: ("Goalkeeper", 199.0, "1990-01-01"),
            7: ("Attack", 190.0, "1990-01-01"),
        }
    )
    store = PanelStore(spark, str(tmp_path))
    store.refresh(before)

    changes = dict(
        store.refresh(after).selectExpr("player_id", "change_type").collect()
    )
    assert changes == {
        2: "update",
        3: "update",
        4: "insert",
        5: "delete",
        6: "update",
        7: "insert",
    }
    assert_same_rows(store.read(), Prepared(after).panel.rows)


def test_initial_refresh_inserts_all_panel_rows(spark, data_dir, panel, tmp_path):
    assert to_sorted_tuples(
        refresh_panel(spark, data_dir, str(tmp_path))
    ) == compute_expected_changes(panel.rows.limit(0), panel.rows)
