"""Tests for the command-line interface."""

from datetime import datetime
from pathlib import Path

import pytest

from sidelined import cli
from sidelined.sources.schemas import REQUESTS
from sidelined.streaming.scoring import read_responses
from tests.support import read_rows, write_rows


def test_options_match_job_parameters(tmp_path):
    (tmp_path / "settings.json").write_text(
        '{"network": {"epochs": 2}, "tree_grid": [{"max_trees": 3}, {"seed": 1}]}'
    )
    options = cli.parse_arguments(
        ["tune_trees", "--data-dir", "in", "--settings", f"{tmp_path}/settings.json"]
    )
    assert (
        options.output_dir,
        options.settings.network.epochs,
        options.settings.network.batch_size,
    ) == (None, 2, 1024)
    assert [(entry.max_trees, entry.seed) for entry in options.settings.tree_grid] == [
        (3, 42),
        (100, 1),
    ]

    options = cli.parse_arguments(
        "refresh_panel --data-dir in --output-dir out --loaded-before 2024-07-01".split()
    )
    assert options.loaded_before == datetime(2024, 7, 1)


@pytest.mark.parametrize(
    "line",
    [
        "no_such_job",
        "zero_inflation",
        'zero_inflation --data-dir in --rules {"typo":1}',
    ],
)
def test_rejects_invalid_arguments(line):
    with pytest.raises(SystemExit):
        cli.parse_arguments(line.split())


def test_job_result_is_written_to_output_dir(spark, data_dir, tmp_path, capsys):
    argv = [
        "injury_totals",
        "--data-dir",
        data_dir,
        "--output-dir",
        str(tmp_path),
        "--rules",
        '{"first_season": 2024}',
    ]
    cli.run_job(spark, cli.parse_arguments(argv))
    assert {row["season_id"] for row in read_rows(tmp_path, "injury_totals")} == {
        2024,
        2025,
    }
    assert "injuries_count" in capsys.readouterr().out


def test_streaming_job_processes_all_available_input(spark, data_dir, tmp_path):
    requests = read_rows(data_dir, REQUESTS)
    write_rows(tmp_path / "in" / "all.parquet", REQUESTS, requests)
    dir_args = [
        "--input-dir",
        f"{tmp_path}/in",
        "--output-dir",
        f"{tmp_path}/out",
        "--model-dir",
        data_dir,
    ]
    cli.run_job(spark, cli.parse_arguments(["answer_arrivals", *dir_args]))
    assert read_responses(spark, f"{tmp_path}/out").count() == len(requests)


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in cli.discover_jobs() if f"`{name}`" not in readme] == []
