"""End-to-end tests of the preparation pipeline on a few players, each covering one rule."""

from statistics import median

import pytest

from sidelined.columns import DAYS_MISSED_COLUMNS, KEY_COLUMNS, PANEL_COLUMNS
from sidelined.operators import cleaning, totals
from sidelined.operators.imputation import Medians, materialize_with_medians
from sidelined.operators.panel import build_candidate_seasons
from sidelined.operators.prepared import Prepared
from sidelined.plans import preparation, quality
from sidelined.rules import POSITION_ROLES, StudyRules
from sidelined.sources.schemas import INJURIES, PERFORMANCES, PROFILES, SchemaError
from sidelined.sources.tables import (
    Sources,
    overwrite_table,
    read_table,
    create_small_df,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    read_rows,
    make_input_df,
    to_sorted_tuples,
    write_rows,
)

PROFILE_ROWS = [
    (1, "1995-12-31", "Attack - Left Winger", 180.0),
    (
        1,
        " 1995-12-31 00:00:00",
        "Attack",
        180.0,
    ),  # Duplicate of the previous row after cleaning.
    (2, None, "Attack", 0.0),
    (3, "1990-06-01", "Attack - Centre-Forward", 191.0),
    (4, "1992-01-01", "Coach", 175.0),
    (
        5,
        "1950-01-01",
        "Goalkeeper",
        float("nan"),
    ),  # The group has no heights, so the median must exclude this age.
    (7, "1992-01-01", "Attack", 150.0),
    (7, "1992-01-01", "Attack", None),  # Conflicts with the previous row.
    (None, "1992-01-01", "Attack", 150.0),
]
PERFORMANCE_ROWS = [
    (1, "18/19", 10, 2.0),
    (1, "2018/19", 5, float("nan")),
    (1, "19/2020", 20, 4.0),
    (1, "20/21", 0, 0.0),
    (1, "2021", 8, 1.0),
    (1, "99/00", 9, 9.0),
    (1, "bad", 9, 9.0),
    (2, "22/23", 3, None),
    (2, "23/24", 2, 0.5),
    (2, "23/24", 2, 0.5),
    (3, "19/20", 30, 10.0),
    (3, "20/21", 25, 8.0),
    (3, "21/22", 2, 0.0),
    *((player_id, "18/19", 7, 0.0) for player_id in (4, 5, 6, 7, None)),
]
INJURY_ROWS = [
    (1, "18/19", "Hamstring injury", "2018-09-01", 10.0),
    (1, "18/19", "Cruciate ligament tear", "2019-01-01", 20.0),
    (1, "18/19", "Flu", "1996-01-01", 5.0),
    (1, "18/19", "Flu", "2025-12-31 00:00:01", 5.0),
    (1, "19/20", "Ankle sprain", "2025-12-31", 7.0),
    (1, "19/20", "Ankle sprain", "2020-02-01", 366.0),
    (1, "20/21", "Broken toe", "2020-09-01", 50.0),
    (1, "21/22", None, "2021-09-01", 365.0),
    (2, "22/23", "Flu", "2022-12-01", float("nan")),
    (2, "23/24", "Calf strain", "2023-07-01", 200.0),
    (2, "23/24", "Calf strain", "2023-07-01", 200.0),
    (3, "20/21", "Back problems", "2020-11-01", 12.0),
    (3, "21/22", "Broken toe", "2021-07-01", 200.0),
    (3, "21/22", "Knee surgery", "2022-02-01", 200.0),
    (4, "18/19", "Flu", "2018-09-01", 3.0),
    (None, "18/19", "Flu", "2018-09-01", 4.0),
]


def to_dicts(columns: str, rows) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_sources(
    spark, injuries=INJURY_ROWS, performances=PERFORMANCE_ROWS, profiles=PROFILE_ROWS
) -> Sources:
    return Sources(
        make_input_df(
            spark,
            INJURIES,
            to_dicts(
                "player_id season_name injury_reason from_date days_missed", injuries
            ),
        ),
        make_input_df(
            spark,
            PERFORMANCES,
            to_dicts("player_id season_name nb_on_pitch goals", performances),
        ),
        make_input_df(
            spark,
            PROFILES,
            to_dicts("player_id date_of_birth position height", profiles),
        ),
    )


@pytest.fixture(scope="module")
def prepared(spark):
    return Prepared(make_sources(spark))


def test_panel_rows(prepared):
    columns = "nb_on_pitch assists goals height age total_days_missed has_next_season next_season_days"
    assert prepared.panel.rows.columns == list(PANEL_COLUMNS)
    assert to_sorted_tuples(
        prepared.panel.rows.selectExpr(*KEY_COLUMNS, *columns.split())
    ) == [
        (1, 2018, 15, 0, 2, 180, 23, 30, True, 7),
        (1, 2019, 20, 0, 4, 180, 24, 7, False, 365),
        (1, 2021, 8, 0, 1, 180, 26, 365, False, None),
        (2, 2022, 3, 0, 0, 185.5, 27.5, 0, True, 0),
        (2, 2023, 4, 0, 1, 185.5, 27.5, 0, False, None),
        (3, 2019, 30, 0, 10, 191, 29, 0, True, 12),
        (3, 2020, 25, 0, 8, 191, 30, 12, False, None),
    ]


def test_labelled_rows(prepared):
    labelled_df = prepared.panel.labelled.selectExpr(
        *KEY_COLUMNS, "split", "exp(log_next_season_days)"
    )
    assert to_sorted_tuples(labelled_df) == [
        (1, 2018, "train", pytest.approx(8)),
        (2, 2022, "test", 1),
        (3, 2019, "val", pytest.approx(13)),
    ]


def test_rows_with_undefined_log_target_are_not_labelled(spark):
    spells = [
        (1, "19/20", "Flu", "2020-01-01", -1.0),
        (3, "20/21", "Flu", "2021-01-01", -0.5),
    ]
    labelled_df = Prepared(make_sources(spark, injuries=spells)).panel.labelled
    assert to_sorted_tuples(
        labelled_df.where("player_id <> 2").selectExpr(*KEY_COLUMNS, "next_season_days")
    ) == [
        (3, 2019, -0.5),
        (3, 2020, 0),
    ]


def test_panel_applies_custom_study_rules(spark):
    rules = StudyRules(
        first_season=2020,
        day_limit=400,
        last_train_season=2020,
        injury_keywords={"tendon": ("calf",)},
    )
    labelled_df = Prepared(make_sources(spark), rules).panel.labelled
    assert to_sorted_tuples(
        labelled_df.selectExpr(
            *KEY_COLUMNS, "split", "days_missed_unknown", "next_season_days"
        )
    ) == [
        (2, 2022, "test", 0, 400),
        (3, 2020, "train", 12, 400),
    ]


def test_age_is_not_imputed_when_all_ages_are_null(spark):
    seasons_df = create_small_df(
        spark,
        [("Attack", 180.0, None), ("Attack", None, None)],
        "position_group string, height double, age double",
    )
    assert to_sorted_tuples(Medians.fit(seasons_df).fill(seasons_df)) == [
        ("Attack", 180, None, False, False),
        ("Attack", 180, None, True, False),
    ]


@pytest.mark.parametrize("middle", [180.5, 180.123, -4.0, 1e6])
def test_medians_are_exact_for_typical_and_edge_case_heights(
    spark, middle, either_size
):
    heights = [170.0, middle, middle, 190.0, None]
    rows = [
        (group, height, 20.0 + index)
        for group in POSITION_ROLES
        for index, height in enumerate(heights)
    ]
    seasons_df = create_small_df(
        spark,
        rows + [(None, 150.01, 99.0)] * 30,
        "position_group string, height double, age double",
    )
    assert materialize_with_medians(seasons_df)[1] == Medians(
        dict.fromkeys(POSITION_ROLES, median(heights[:-1])), 22.0
    )


def test_jobs_accept_published_panel_as_input(spark, data_dir, panel, tmp_path):
    preparation.player_season_panel(spark, data_dir, str(tmp_path))
    assert_same_rows(preparation.training_table(spark, str(tmp_path)), panel.labelled)


def test_sample_panel_satisfies_invariants(panel):
    panel_pdf = panel.rows.toArrow().to_pandas()
    assert not panel_pdf.duplicated(["player_id", "season_id"]).any()
    assert (
        panel_pdf[list(DAYS_MISSED_COLUMNS)].sum(axis=1) == panel_pdf.total_days_missed
    ).all()
    assert panel_pdf.total_days_missed.max() <= 365
    assert panel_pdf.drop(columns="next_season_days").notna().all(axis=None)


def test_panel_plan_scans_each_source_once_and_stays_in_the_jvm(
    spark, data_dir, either_size
):
    prepared = Prepared.read(spark, data_dir)
    workload_df = totals.aggregate_season_workload(prepared.appearances)
    absence_df = totals.aggregate_season_absence(prepared.spells)
    plan = get_physical_plan(
        build_candidate_seasons(
            workload_df,
            absence_df,
            cleaning.get_valid_profiles(prepared.sources.profiles),
        )
    )

    assert plan.count(") Scan parquet") == 3
    assert plan.count("Arguments: hashpartitioning") <= 4
    assert "GreaterThan(nb_on_pitch,0)" in plan
    assert not any(
        token in plan
        for token in ("Python", "SinglePartition", "team_name", "end_date", "remarks")
    )


def test_invalid_profiles_are_quarantined(spark, tmp_path, either_size):
    profiles = to_dicts(
        "player_id date_of_birth position height", [*PROFILE_ROWS, PROFILE_ROWS[-1]]
    )
    write_rows(tmp_path / f"{PROFILES}.parquet", PROFILES, profiles)

    valid_df = preparation.clean_profiles(spark, str(tmp_path), str(tmp_path / "out"))

    assert [row[0] for row in to_sorted_tuples(valid_df)] == [1, 2, 3, 4, 5]
    quarantine_df = spark.read.parquet(
        f"{tmp_path}/out/quarantine/untrusted_profiles.parquet"
    )
    assert to_sorted_tuples(
        quarantine_df.selectExpr("player_id", "reject_reason", "copies", "height")
    ) == [
        (7, "conflict", 1, 150),
        (7, "conflict", 1, None),
        (None, "no_player_id", 2, 150),
    ]


def test_training_table_is_partitioned_by_split(spark, data_dir, tmp_path):
    preparation.training_table(spark, data_dir, str(tmp_path))
    val_df = spark.read.parquet(f"{tmp_path}/training_table.parquet/split=val")
    assert to_sorted_tuples(val_df.selectExpr("season_id").distinct()) == [
        (2019,),
        (2020,),
        (2021,),
    ]


def test_missing_required_column_raises_schema_error(spark, tmp_path):
    for table_name, df in make_sources(spark).by_name().items():
        overwrite_table(df.drop("position", "team_name"), str(tmp_path), table_name)

    assert read_table(spark, str(tmp_path), PERFORMANCES).where(
        "team_name IS NULL"
    ).count() == len(PERFORMANCE_ROWS)
    with pytest.raises(
        SchemaError, match="player_profiles lacks the columns: position"
    ):
        quality.validate_sources(spark, str(tmp_path))


def test_job_rejects_same_input_and_output_dir(spark, tmp_path):
    write_rows(tmp_path / f"{PROFILES}.parquet", PROFILES, [{"player_id": 1}])
    with pytest.raises(ValueError, match="must differ"):
        preparation.clean_profiles(spark, str(tmp_path), f"file:{tmp_path}/")
    assert len(read_rows(tmp_path, PROFILES)) == 1
