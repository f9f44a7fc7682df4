"""Tests for absence episodes, spell date profiling, and previews of the preparation stages."""

from datetime import date, datetime

import pytest

from sidelined.operators.cleaning import clean_spells
from sidelined.operators.episodes import merge_spells
from sidelined.operators.previews import preview_cells
from sidelined.operators.profiling import summarize_spell_dates_by_season
from sidelined.plans import sql
from sidelined.sources.schemas import INJURIES
from sidelined.sources.tables import create_small_df
from tests.support import make_input_df, to_sorted_tuples


def injuries(spark, spells):
    columns = ("player_id", "season_name", "from_date", "days_missed", "end_date")
    return make_input_df(
        spark, INJURIES, [dict(zip(columns, spell)) for spell in spells]
    )


def test_merges_only_overlapping_or_adjacent_spells(spark):
    spells = [
        (1, "2019", "2020-01-01 23:00:00", 20, "2020-01-02"),
        *[(1, "2019", "2020-01-03", 2)] * 2,
        (1, "2020", "2020-01-21", 0.25),
        (1, "2019", "2020-01-22", 0),
        (1, "2019", "2020-01-23", 1.5),
        (2, "2019", "2020-01-22", 1),
        (None, "2019", "2020-01-22", 5),
    ]
    assert to_sorted_tuples(merge_spells(clean_spells(injuries(spark, spells)))) == [
        (1, date(2020, 1, 1), date(2020, 1, 21), 21, 4, 24.25, 4),
        (1, date(2020, 1, 23), date(2020, 1, 24), 2, 1, 1.5, 0),
        (2, date(2020, 1, 22), date(2020, 1, 22), 1, 1, 1, 0),
    ]
    assert to_sorted_tuples(merge_spells(clean_spells(injuries(spark, [])))) == []


def test_counts_anomalous_spell_dates_per_season(spark, either_size):
    spells = [
        (1, "2000", "1999-12-31 23:59:59", 1),
        (None, "2000", "2000-01-01", 1),
        (1, "2024", "2025-12-31", 1),
        (1, "2024", "2025-12-31 00:00:01", 1),
        (1, "2024", "soon", 1),
        (1, "2024", "1990-01-01", 366),
        (1, "1999", "1990-01-01", 1),
    ]
    report = {
        row[:2]: row
        for row in summarize_spell_dates_by_season(injuries(spark, spells)).collect()
    }
    assert {key: (row.spells, row.n, *row[-3:]) for key, row in report.items()} == {
        ("from_date", "2000"): (2, 2, 1, 0, 1),
        ("from_date", "2024"): (3, 2, 0, 1, 0),
        ("from_date", "all"): (5, 4, 1, 1, 1),
        ("end_date", "2000"): (2, 0, 0, 0, 0),
        ("end_date", "2024"): (3, 0, 0, 0, 0),
        ("end_date", "all"): (5, 0, 0, 0, 0),
    }
    assert (
        report["from_date", "2000"].mean
        == report["from_date", "2000"].q3
        == datetime(1999, 12, 31, 23, 59, 59)
    )


def test_date_summary_includes_total_rows_for_empty_input(spark):
    assert to_sorted_tuples(summarize_spell_dates_by_season(injuries(spark, []))) == [
        (column, "all", 0, 0, *[None] * 6, 0, 0, 0)
        for column in ("end_date", "from_date")
    ]


def test_preview_sorts_nan_last_and_text_by_code_point(spark):
    rows = [
        (float("nan"), "b"),
        (None, "a"),
        (1.0, "\U0001f600"),
        (1.0, "～"),
        (1.0, "～"),
        (None, None),
    ]
    cells_df = preview_cells(
        create_small_df(spark, rows, "number double, place string"), 5
    )
    sorted_cells = sorted(cells_df.collect(), key=lambda cell: cell.place)
    assert [
        cell.float_value for cell in sorted_cells if cell.column_name == "number"
    ] == [1, 1, 1, None, None]
    assert (
        "".join(cell.text_value for cell in sorted_cells if cell.column_name == "place")
        == "～～\U0001f600ab"
    )
    with pytest.raises(ValueError, match="flag"):
        preview_cells(create_small_df(spark, [], "flag boolean"), 5)
