"""Tests for ingesting CSV deliveries and directories. The malformed files are synthetic test data."""

import re

import pytest
from sidelined.sources.csv_deliveries import (
    get_accepted_records,
    build_ledger_entries,
    parse_mixed_deliveries,
    get_rejected_records,
)
from sidelined.sources.schemas import (
    DELIVERIES,
    PROFILES,
)
from tests.support import make_input_df, to_sorted_tuples

BOM = "\N{BYTE ORDER MARK}"
HEADER = "player_id,date_of_birth,position,height"
LONG_NOTE = 'a ""long"" note,\n' * 50_000
FILES = {
    1: (
        f'{BOM}\r\n"height",position,x,player_id,date_of_birth,height\r\n'
        ' 1e2 ,"a,""b""\r\nc\\",?, +7 , d ,?\r\n\r\n0\r\n'
    ),
    2: f'{HEADER}\n1,"N/A",NaN,""\n2,,,,\n3.0,,,\n4,,,tall\n9223372036854775808,,,\n5, NA,x\ry,-.5',
    3: f'{HEADER},remarks\n6,,,,"{LONG_NOTE}"\n6,,,,\n',
    4: HEADER,
    5: "\n\n",
    6: "player_id,Position,height\n1,Attack,180\n",
    7: f'{HEADER}\n1,,"never closed,180\n',
    8: f'{HEADER}\n1,,"closed"early,180\n',
}


@pytest.fixture(scope="module")
def parsed(spark):
    deliveries = [
        {"file_id": file_id, "dataset": PROFILES, "content": content}
        for file_id, content in FILES.items()
    ]
    unknown_dataset_delivery = {"file_id": 9, "dataset": "transfers", "content": HEADER}
    return parse_mixed_deliveries(
        make_input_df(spark, DELIVERIES, [*deliveries, unknown_dataset_delivery])
    )


def test_maps_columns_by_name_and_preserves_text(parsed):
    assert to_sorted_tuples(get_accepted_records(parsed, PROFILES)) == [
        (1, 7, " d ", 'a,"b"\r\nc\\', 100),
        (1, None, None, None, 0),
        (2, 1, None, None, None),
        (2, 5, " NA", "x\ry", -0.5),
        (3, 6, None, None, None),
        (3, 6, None, None, None),
    ]


def test_rejected_records_include_reason(parsed):
    assert to_sorted_tuples(get_rejected_records(parsed).drop("dataset")) == [
        (2, 2, "too_many_fields", "2,,,,"),
        (2, 3, "bad_number: player_id", "3.0,,,"),
        (2, 4, "bad_number: height", "4,,,tall"),
        (2, 5, "bad_number: player_id", "9223372036854775808,,,"),
        (5, None, "no_header", None),
        (6, None, "missing_columns: date_of_birth, position", None),
        (7, None, "broken_quoting", None),
        (8, None, "broken_quoting", None),
        (9, None, "unknown_dataset", None),
    ]


def test_ledger_has_entry_for_every_file(parsed):
    loaded = [
        (1, "loaded", 2, 0),
        (2, "loaded", 2, 4),
        (3, "loaded", 2, 0),
        (4, "loaded", 0, 0),
    ]
    rejected = [(file_id, "rejected", 0, 0) for file_id in range(5, 10)]
    assert (
        to_sorted_tuples(build_ledger_entries(parsed).drop("dataset"))
        == loaded + rejected
    )


@pytest.fixture
def tiny_splits(spark):
    settings = {
        "spark.sql.files.maxPartitionBytes": "300",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    for name, value in {**settings, "spark.sql.files.openCostInBytes": "0"}.items():
        spark.conf.set(name, value)
    yield
    for name in [*settings, "spark.sql.files.openCostInBytes"]:
        spark.conf.unset(name)
