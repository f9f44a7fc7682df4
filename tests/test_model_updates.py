"""Tests for releasing a retrained network and bootstrapping the metric differences between two releases."""

from datetime import datetime

import numpy as np
import pytest

from sidelined.columns import KEY_COLUMNS
from sidelined.models.bundles import load_bundle, init_model_dir
from sidelined.models.experiment import FULL_TRAIN_SPLITS, Experiment, ModelSettings
from sidelined.models.network import flatten
from sidelined.models.network_training import NetworkSettings
from sidelined.operators.metrics import rank_by_risk
from sidelined.operators.ranking import with_ranks_by_count
from sidelined.operators.resampling import (
    METRICS,
    compute_bootstrap_weights,
    compute_bootstrap_metrics,
)
from sidelined.plans.evaluation import HELD_OUT_SPLITS, model_gap_uncertainty
from sidelined.plans.training import retrain_and_release
from sidelined.runtime.folders import replacing
from sidelined.sources.schemas import BUNDLES
from sidelined.sources.tables import create_small_df, get_table_path
from tests import plain
from tests.by_hand import make_simple_bundle, write_tables
from tests.support import read_rows, to_sorted_tuples, write_rows

FAST_SETTINGS = ModelSettings(network=NetworkSettings(epochs=2))


def write_bundles(model_dir, *records) -> str:
    write_rows(model_dir / f"{BUNDLES}.parquet", BUNDLES, records)
    return str(model_dir)


def test_better_candidate_is_refitted_and_served(spark, data_dir, panel, tmp_path):
    # The incumbent model has a large error and a far-future release date, and does not have the highest ID.
    records = [
        make_simple_bundle(7).to_record(),
        make_simple_bundle(2, datetime(2200, 1, 1), extra_log_days=20).to_record(),
    ]
    model_dir = write_bundles(tmp_path / "models", *records)
    output_dir = str(tmp_path / "store")
    report = {
        row.role: row
        for row in retrain_and_release(
            spark, data_dir, output_dir, model_dir, settings=FAST_SETTINGS
        ).collect()
    }

    assert {
        role: (row.model_id, row.split, row.released) for role, row in report.items()
    } == {
        "incumbent": (2, "val", True),
        "candidate": (None, "val", True),
        "serving": (8, "test", True),
    }
    saved_bundles = {
        record["model_id"]: record for record in read_rows(output_dir, BUNDLES)
    }
    assert len(saved_bundles) == 3 and [
        saved_bundles[7],
        saved_bundles[2],
    ] == read_rows(model_dir, BUNDLES)
    refitted_bundle = (
        Experiment(panel, FAST_SETTINGS).network(*FULL_TRAIN_SPLITS).bundle()
    )
    assert np.array_equal(
        flatten(load_bundle(spark, output_dir).layers), flatten(refitted_bundle.layers)
    )

    test_pdf = plain.to_sorted_pandas(panel.split("test"))
    expected = plain.scores(
        test_pdf.next_season_days,
        np.maximum(plain.predict_network_days(saved_bundles[8], test_pdf), 0),
    )
    assert report["serving"][3:7] == pytest.approx(expected)


def test_candidate_with_equal_mae_is_not_released(spark, data_dir, panel, tmp_path):
    incumbent_record = (
        Experiment(panel, FAST_SETTINGS).network("train").bundle().to_record()
    )
    model_dir = write_bundles(
        tmp_path,
        incumbent_record | {"model_id": 4, "released_at": datetime(2026, 1, 1)},
    )
    report = {
        row.role: row
        for row in retrain_and_release(
            spark, data_dir, model_dir, settings=FAST_SETTINGS
        ).collect()
    }

    assert report["candidate"].mae_days == report["incumbent"].mae_days
    assert not any(row.released for row in report.values())
    assert report["serving"].model_id == 4 and len(read_rows(model_dir, BUNDLES)) == 1


def test_init_model_dir_recovers_from_interrupted_copy(spark, data_dir, tmp_path):
    with pytest.raises(InterruptedError), replacing(
        spark, get_table_path(tmp_path, BUNDLES), staged=True
    ) as staging_path:
        spark.read.parquet(get_table_path(data_dir, BUNDLES)).limit(1).write.parquet(
            staging_path
        )
        raise InterruptedError
    init_model_dir(spark, str(tmp_path), data_dir)
    assert len(read_rows(tmp_path, BUNDLES)) == len(read_rows(data_dir, BUNDLES)) > 1


def test_bootstrap_weights_are_poisson_and_independent():
    weights = compute_bootstrap_weights(
        np.random.default_rng(1).integers(-(2**63), 2**63, 20_000), 20
    )
    assert (weights[:, 0] == 1).all()
    assert weights[:, 1:].mean() == pytest.approx(1, abs=0.01)
    assert np.cov(weights[:, 1:].T) == pytest.approx(np.eye(20), abs=0.05)


def test_bootstrap_metrics_match_scores_on_replicated_rows(spark, either_size):
    rng = np.random.default_rng(2)
    rows = [
        (
            player_id,
            season_id,
            0,
            float(rng.choice([0, 0, 3, 9, 40])),
            float(rng.integers(12)),
        )
        for player_id in range(50)
        for season_id in range(1 + player_id % 4)
    ]
    schema = "player_id long, season_id int, one int, actual_days double, predicted_days double"
    df = create_small_df(spark, rows, schema)
    df = with_ranks_by_count(df, "actual_days").withColumnRenamed(
        "average_rank", "actual_rank"
    )
    [actual] = compute_bootstrap_metrics(
        rank_by_risk(df, ["one"], ["actual_rank"]), "one", resamples=5
    ).values()

    pdf = (
        df.selectExpr("*", "xxhash64(player_id, 0L) AS hashed")
        .toPandas()
        .sort_values(list(KEY_COLUMNS))
    )
    for index, weights in enumerate(
        compute_bootstrap_weights(pdf.hashed.to_numpy(), 5).T[1:].astype(int)
    ):
        _, *expected = plain.scores(
            pdf.actual_days.repeat(weights), pdf.predicted_days.repeat(weights)
        )
        assert [actual[metric][index] for metric in METRICS] == pytest.approx(expected)


def test_standard_errors_match_sampling_players_with_replacement(
    spark, learning_dir, learning_panel
):
    report = {
        row[:2]: row for row in model_gap_uncertainty(spark, learning_dir).collect()
    }
    records = sorted(
        read_rows(learning_dir, BUNDLES),
        key=lambda record: (record["released_at"], record["model_id"]),
    )
    rng = np.random.default_rng(3)
    assert len(report) == len(HELD_OUT_SPLITS) * len(METRICS)

    for split in HELD_OUT_SPLITS:
        split_pdf = plain.to_sorted_pandas(learning_panel.split(split))
        predictions = [
            np.maximum(plain.predict_network_days(record, split_pdf), 0)
            for record in records[-2:]
        ]
        player_ids, player_indices = np.unique(split_pdf.player_id, return_inverse=True)
        resamples = rng.multinomial(
            len(player_ids), np.full(len(player_ids), 1 / len(player_ids)), 400
        )
        metric_diffs = []
        for weights in [np.ones(len(player_ids), int), *resamples]:
            actual_days = split_pdf.next_season_days.to_numpy().repeat(
                weights[player_indices]
            )
            old_scores, new_scores = (
                plain.scores(actual_days, np.repeat(days, weights[player_indices]))[1:]
                for days in predictions
            )
            metric_diffs.append(np.subtract(new_scores, old_scores))
        for metric, diff, std_error in zip(
            METRICS, metric_diffs[0], np.std(metric_diffs[1:], axis=0)
        ):
            assert report[split, metric][2:] == (
                len(player_ids),
                pytest.approx(diff),
                pytest.approx(std_error, rel=0.15),
            )


def test_model_gap_requires_two_releases_and_a_defined_metric(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    assert to_sorted_tuples(model_gap_uncertainty(spark, data_dir)) == []

    model_dir = write_bundles(
        tmp_path / "models",
        make_simple_bundle(1).to_record(),
        make_simple_bundle(2).to_record(),
    )
    assert to_sorted_tuples(model_gap_uncertainty(spark, data_dir, model_dir)) == [
        (split, metric, 1, *((0, 0) if metric == "mae_days" else (None, None)))
        for split in sorted(HELD_OUT_SPLITS)
        for metric in METRICS
    ]
