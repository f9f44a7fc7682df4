"""Edge-case tests for scalar expressions. All malformed strings are synthetic test data."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from sidelined.functions.calendar import (
    from_epoch_seconds,
    parse_timestamp,
    to_epoch_seconds,
)
from sidelined.functions.categories import (
    injury_group,
    position_group,
    risk_band,
    temporal_split,
)
from sidelined.functions.sql import literal
from sidelined.functions.targets import (
    days_from_log,
    prediction_message,
    round_days_for_display,
)
from sidelined.functions.text import (
    parse_decimal,
    form_decode,
    normalize_text,
    parse_integer,
)
from sidelined.operators.cleaning import with_season_id
from sidelined.rules import StudyRules
from sidelined.sources.tables import create_small_df

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"


def evaluate_expr(spark, expression: str, inputs, data_type: str = "string") -> dict:
    """Evaluate a SQL expression over column ``x`` and map each input to its result."""
    rows = (
        create_small_df(spark, [(value,) for value in inputs], f"x {data_type}")
        .selectExpr(expression)
        .collect()
    )
    return dict(zip(inputs, (row[0] for row in rows)))


def test_parses_season_names(spark):
    expected = {
        "22/23": 2022,
        "1909/10": 1909,
        "99/2000": 1999,
        "2023/2024": 2023,
        "1984": 1984,
        "84": 1984,
        "99/00": 1999,
        "49/50": 2049,
        "50/51": 1950,
        "60/2061": 2060,
        "61/2061": 2061,
        "62/2061": 1962,
        "2020/1999": 2020,
        "00": 2000,
        "22 / 23": 2022,
        f"\t{NO_BREAK_SPACE}22/2023\r\n": 2022,
        "0007": 7,
        "99/0001": -1,
        **dict.fromkeys(
            [
                "2022-23",
                "22/23/24",
                "202",
                "22/",
                "/22",
                "2 2",
                "22/234",
                "+2/23",
                "20.1",
            ]
        ),
        **dict.fromkeys(["٢٠٢٢", "", None]),
    }
    seasons_df = create_small_df(
        spark, [(name,) for name in expected], "season_name string"
    )
    assert dict(with_season_id(seasons_df).collect()) == expected


def test_parses_timestamps(spark):
    invalid_dates = [
        "2021-02-29",
        "2020-13-01",
        "2020-07",
        "2020-7-1",
        "03.04.2020",
        "0000-01-01",
        "2020-01-01 24:00:00",
        "2020-01-01 10:00:60",
        "2020-01-01 10:00",
        "2020-01-01T10:00:00Z",
        "\t2020-01-01",
        "2020-01-01\n",
        "",
        None,
    ]
    expected = {
        "2020-02-29": datetime(2020, 2, 29),
        " 2018-11-04T00:30:00 ": datetime(2018, 11, 4, 0, 30),
        "0001-01-01 23:59:59": datetime(1, 1, 1, 23, 59, 59),
        "1582-10-10": datetime(1582, 10, 10),
        **dict.fromkeys(invalid_dates),
    }
    assert evaluate_expr(spark, parse_timestamp("x"), expected) == expected


def test_strict_timestamp_parsing_raises_on_invalid_text_but_allows_null(spark):
    strict_expr = parse_timestamp("x", strict=True)
    assert evaluate_expr(spark, strict_expr, [None, "2020-01-02"]) == {
        None: None,
        "2020-01-02": datetime(2020, 1, 2),
    }
    with pytest.raises(PySparkException, match="unreadable date: soon"):
        evaluate_expr(spark, strict_expr, ["soon"])


def test_epoch_conversion_ignores_time_zone_and_floors_fractional_seconds(spark):
    timestamps = [datetime(2018, 11, 4, 0, 30), datetime(1935, 6, 1), datetime(1, 1, 1)]
    expected_seconds = {
        ts: int((ts - datetime(1970, 1, 1)).total_seconds()) for ts in timestamps
    }
    assert (
        evaluate_expr(spark, to_epoch_seconds("x"), timestamps, "timestamp_ntz")
        == expected_seconds
    )
    expected_timestamps = {
        seconds + 0.75: ts for ts, seconds in expected_seconds.items()
    }
    assert (
        evaluate_expr(spark, from_epoch_seconds("x"), expected_timestamps, "double")
        == expected_timestamps
    )


def test_injury_group_matches_substrings_in_rule_order(spark):
    expected = {
        "Hamstring injury": "muscle",
        "Ankle SPRAIN": "ligament",
        "Achilles tendon problems": "tendon",
        "Knee surgery": "joint_cartilage",
        "Broken toe": "bone_fracture",
        "Dead leg": "contusion_bruise",
        "Back problems": "spine_back",
        "Arthroscopy": "surgery_postop",
        "Flu": "illness_infection",
        "Head injury": "other_medical",
        "Cruciate ligament tear": "muscle",
        "Whiplash": "joint_cartilage",
        "rest " * 20_000 + "fever": "illness_infection",
        "Concussion": "unknown",
        "": "unknown",
        None: "unknown",
    }
    assert evaluate_expr(spark, injury_group(normalize_text("x")), expected) == expected


def test_normalize_text(spark):
    expected = {
        f"{NO_BREAK_SPACE}\t KNÖCHEL  Bruch\r\n": "knöchel  bruch",
        "Flu": "flu",
        " \n": "",
        "": "",
        None: None,
    }
    assert evaluate_expr(spark, normalize_text("x"), expected) == expected


def test_position_group_requires_exact_match(spark):
    expected = {
        "Defender - Sweeper": "Defense",
        "Attack": "Attack",
        "Goalkeeper": "Goalkeeper",
        "Midfield - Left Midfield": "Midfield",
        **dict.fromkeys(
            [
                "attack",
                "Attack ",
                "Defense",
                "Attack - False Nine",
                "Goalkeeper - Sweeper",
                None,
            ]
        ),
    }
    assert evaluate_expr(spark, position_group("x"), expected) == expected


def test_risk_band_upper_bounds_are_inclusive(spark):
    expected = {
        -0.5: "No risk",
        1.0: "No risk",
        1.04: "Low",
        7.0: "Low",
        7.01: "Medium",
        21.0: "Medium",
        21.01: "High",
        60.0: "High",
        60.01: "Severe",
        float("nan"): None,
        None: None,
    }
    assert evaluate_expr(spark, risk_band("x"), expected, "double") == expected


def test_message_shows_one_decimal_and_no_negative_zero(spark):
    expected = {
        1.04: "Predicted days missed: 1.0, Risk level: Low",
        -0.04: "Predicted days missed: 0.0, Risk level: No risk",
        12345678.96: "Predicted days missed: 12345679.0, Risk level: Severe",
        None: None,
    }
    assert (
        evaluate_expr(
            spark,
            prediction_message(round_days_for_display("x"), risk_band("x")),
            expected,
            "double",
        )
        == expected
    )


def test_days_from_log_clamps_to_zero_and_preserves_null(spark):
    assert evaluate_expr(
        spark, days_from_log("x", floor=True), [-2.0, None], "double"
    ) == {-2.0: 0.0, None: None}


def test_temporal_split(spark):
    expected = {2018: "train", 2019: "val", 2021: "val", 2022: "test"}
    assert evaluate_expr(spark, temporal_split("x"), expected, "int") == expected


def test_numeric_parsing_is_strict(spark):
    decimals = {" -1.5e2 ": -150.0, "+.5": 0.5, "7.": 7.0}
    decimals |= dict.fromkeys(["7d", "NaN", "inf", "1,5", "0x10", "\t1", ""])
    assert evaluate_expr(spark, parse_decimal("x"), decimals) == decimals
    integers = {
        " +7 ": 7,
        str(-(2**63)): -(2**63),
        **dict.fromkeys([str(2**63), "7.0", "1e3", "7\n", ""]),
    }
    assert evaluate_expr(spark, parse_integer("x"), integers) == integers


def test_single_character_parses_as_integer_only_if_ascii_digit(spark):
    expected = dict.fromkeys(map(chr, range(256))) | {
        str(digit): digit for digit in range(10)
    }
    assert evaluate_expr(spark, parse_integer("x"), expected) == expected


def test_form_decode_preserves_malformed_escapes(spark):
    expected = {
        "D%C3%A9fense+x": "Défense x",
        "a+b": "a b",
        "50%": "50%",
        "%zz%41": "%zzA",
        "%2B1": "+1",
        "%2541": "%41",
    }
    assert evaluate_expr(spark, form_decode("x"), expected) == expected


@pytest.mark.parametrize(
    "value",
    [
        "it's",
        "back\\slash\\n",
        "${env:HOME}",
        "100% _",
        "足首\n",
        0.1 + 0.2,
        -1e-300,
        None,
    ],
)
def test_sql_literals_round_trip(spark, value):
    assert spark.sql(f"SELECT {literal(value)}").first()[0] == value


def test_rules_reject_groups_without_a_column():
    with pytest.raises(ValueError, match="dental"):
        StudyRules(injury_keywords={"dental": ("tooth",)})
