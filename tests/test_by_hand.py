"""Tests that run jobs on a few players and compare the output with hand-computed results."""

import math
import statistics
from datetime import datetime
from math import expm1, inf, log

import pytest

from sidelined.columns import TARGET_COLUMN
from sidelined.operators import ranking
from sidelined.plans import evaluation, exploration, preparation
from sidelined.sources.schemas import BUNDLES, INJURIES, PROFILES
from tests.by_hand import make_simple_bundle, write_tables
from tests.support import to_sorted_tuples, write_rows


def write_published_panel(spark, raw_dir, output_dir) -> str:
    preparation.player_season_panel(spark, raw_dir, str(output_dir))
    write_rows(
        output_dir / f"{BUNDLES}.parquet", BUNDLES, [make_simple_bundle().to_record()]
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def raw_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("raw"))


@pytest.fixture(scope="module")
def panel_dir(spark, raw_dir, tmp_path_factory):
    return write_published_panel(spark, raw_dir, tmp_path_factory.mktemp("panel"))


def approx_rows(*rows):
    return [pytest.approx(row) for row in rows]


def test_zero_inflation(spark, panel_dir):
    assert to_sorted_tuples(exploration.zero_inflation(spark, panel_dir)) == [
        (0, 2, 0.4),
        (1, 3, 0.6),
    ]


def test_split_summary(spark, panel_dir):
    assert to_sorted_tuples(exploration.split_summary(spark, panel_dir)) == approx_rows(
        ("test", 2022, 2022, 1, 1, 61),
        ("train", 2017, 2018, 3, 2 / 3, 28 / 3),
        ("val", 2019, 2019, 1, 0, 0),
    )


def test_full_train_rows(spark, panel_dir):
    assert to_sorted_tuples(
        preparation.full_train_rows(spark, panel_dir)
    ) == approx_rows(
        (1, 2017, "train", log(22), 1, 5),
        (1, 2018, "train", log(8), 1, 5),
        (1, 2019, "val", 0, 0, 1),
        (2, 2018, "train", 0, 0, 1),
    )


def test_injury_recurrence(spark, panel_dir):
    rows = to_sorted_tuples(exploration.injury_recurrence(spark, panel_dir))
    assert [row for row in rows if row[2] < 5] == approx_rows(
        ("illness_infection", False, 3, 2 / 3, 1 / 3, 28 / 3),
        ("illness_infection", True, 2, 1 / 2, 0, 61 / 2),
        ("muscle", False, 3, 1 / 3, 1 / 3, 61 / 3),
        ("muscle", True, 2, 1, 1 / 2, 14),
    )
    assert [row[1:] for row in rows if row[2] == 5] == approx_rows(
        *[(False, 5, 0.6, 0, 17.8)] * 9
    )


def test_correlations(spark, panel_dir):
    target = [log(22), log(8), 0, 0, log(62)]
    ages = [18.5, 18.5, 18.5, 18, 18.5]
    assists = [2, 8, 5, 8, 0]
    goals = [0, 0, 50, 0, 50]
    muscle_days = [10, 21, 0, 0, 0]
    illness_days = [0, 0, 7, 0, 3]
    total_days = [10, 21, 7, 0, 3]
    ranked = sorted(
        exploration.target_corr(spark, panel_dir).collect(), key=lambda row: row.place
    )
    assert [tuple(row) for row in ranked[:9]] == approx_rows(
        (TARGET_COLUMN, 1, 1),
        ("subed_in", -statistics.correlation(assists, target), 2),
        ("age", statistics.correlation(ages, target), 3),
        ("days_missed_muscle", statistics.correlation(muscle_days, target), 4),
        ("total_days_missed", statistics.correlation(total_days, target), 5),
        ("goals", statistics.correlation(goals, target), 6),
        (
            "days_missed_illness_infection",
            statistics.correlation(illness_days, target),
            7,
        ),
        ("assists", statistics.correlation(assists, target), 8),
        ("days_missed_bone_fracture", None, 9),
    )

    assists_age_corr = -1.7 / math.sqrt(51.2 * 0.2)
    assists_goals_corr = -210 / math.sqrt(51.2 * 3000)
    assert to_sorted_tuples(
        exploration.collinear_pairs(spark, panel_dir)
    ) == approx_rows(
        ("age", "assists", assists_age_corr, False),
        ("age", "subed_in", -assists_age_corr, False),
        ("age", "total_days_missed", statistics.correlation(ages, total_days), False),
        ("assists", "goals", assists_goals_corr, False),
        ("assists", "subed_in", -1, True),
        (
            "days_missed_illness_infection",
            "days_missed_muscle",
            statistics.correlation(illness_days, muscle_days),
            False,
        ),
        (
            "days_missed_illness_infection",
            "goals",
            statistics.correlation(illness_days, goals),
            False,
        ),
        (
            "days_missed_muscle",
            "goals",
            statistics.correlation(muscle_days, goals),
            False,
        ),
        (
            "days_missed_muscle",
            "total_days_missed",
            statistics.correlation(muscle_days, total_days),
            True,
        ),
        ("goals", "subed_in", -assists_goals_corr, False),
    )


def test_probability_calibration(spark, panel_dir):
    assert to_sorted_tuples(
        evaluation.probability_calibration(spark, panel_dir)
    ) == approx_rows(
        ("test", 9, 1, 1, 1), ("train", 5, 3, 0.5, 2 / 3), ("val", 9, 1, 1, 0)
    )


def test_risk_band_outcomes(spark, panel_dir):
    assert to_sorted_tuples(evaluation.risk_band_outcomes(spark, panel_dir)) == [
        ("test", "No risk", "Severe", 1, 1, 61),
        ("train", "High", "Low", 1, 0.5, 7),
        ("train", "High", "No risk", 1, 0.5, 0),
        ("train", "Low", "Medium", 1, 1, 21),
        ("val", "Severe", "No risk", 1, 1, 0),
    ]


def test_average_rank_computes_both_ranks_with_one_sort(spark, panel_dir, monkeypatch):
    sort_calls = []
    original_sort = ranking._sorted_slices
    monkeypatch.setattr(
        ranking,
        "_sorted_slices",
        lambda df, order: sort_calls.append(order) or original_sort(df, order),
    )
    ranks = [
        row[4:] for row in to_sorted_tuples(evaluation.average_rank(spark, panel_dir))
    ]
    assert (
        ranks == [(4, 2), (3, 3.5), (1.5, 5), (1.5, 3.5), (5, 1)]
        and len(sort_calls) == 1
    )


def test_previews_of_raw_and_cleaned_tables(spark, raw_dir):
    assert [
        row.player_id
        for row in exploration.panel_preview(spark, raw_dir, 2, PROFILES).collect()
    ] == [1, 2]
    [first_row] = exploration.panel_preview(
        spark, raw_dir, 1, "clean_injuries"
    ).collect()
    assert (first_row.season_id, first_row.injury_group) == (2017, "muscle")
    with pytest.raises(ValueError, match="expected one of"):
        exploration.panel_preview(spark, raw_dir, table="transfers")


def test_date_summary_includes_misdated_spells_after_season_filter(spark, tmp_path):
    start_dates = {"1990": "1990-05-01", "2020": "1920-05-01", "2021": "2021-05-01"}
    rows = [
        {"season_name": season, "from_date": from_date, "days_missed": 1}
        for season, from_date in start_dates.items()
    ]
    write_rows(tmp_path / f"{INJURIES}.parquet", INJURIES, rows)
    write_rows(tmp_path / f"{PROFILES}.parquet", PROFILES, [])
    summary = (
        exploration.describe_dates(spark, str(tmp_path), "in_study")
        .filter("column_name = 'from_date'")
        .first()
    )
    assert (summary.n, summary.earliest) == (2, datetime(1920, 5, 1))
