"""Tests for boosted trees and model comparisons. Ensembles are kept small because each tree triggers several Spark jobs."""

from dataclasses import astuple, replace

import numpy as np
import pytest

from sidelined.columns import TARGET_COLUMN
from sidelined.models.encoding import Encoding
from sidelined.models.experiment import (
    DEFAULT_SETTINGS,
    ModelSettings,
    SplitMetrics,
    argmax_spearman,
    argmin_mae,
)
from sidelined.models.network_training import NetworkSettings
from sidelined.models.trees import (
    TreeModel,
    TreeRows,
    TreeSettings,
    fit_trees,
    fit_until_no_gain,
    truncate_at_early_stop,
)
from sidelined.plans import training
from tests import plain
from tests.support import to_sorted_tuples

FAST_TREE_SETTINGS = TreeSettings(max_trees=6, max_leaves=8, learning_rate=0.3)
FAST_NETWORK_SETTINGS = NetworkSettings(epochs=3, batch_size=256)
SETTINGS = ModelSettings(
    trees=FAST_TREE_SETTINGS,
    tree_grid=(TreeSettings(max_trees=1, max_leaves=2), FAST_TREE_SETTINGS),
    final_trees=FAST_TREE_SETTINGS,
    network=FAST_NETWORK_SETTINGS,
    network_grid=(FAST_NETWORK_SETTINGS,),
)


@pytest.fixture(scope="module")
def labelled(learning_panel):
    return plain.to_sorted_pandas(learning_panel.labelled)


def compute_ridge_scores(labelled, split: str) -> tuple:
    split_pdf = labelled[labelled.split == split]
    return plain.scores(
        split_pdf.next_season_days,
        plain.predict_ridge_days(labelled[labelled.split == "train"], split_pdf),
    )


@pytest.mark.parametrize(
    ("errors", "kept"),
    [
        ([5, 4, 3], 3),
        ([5, 4, 4, 4, 1], 4),
        ([5, 6, 4, 7, 8, 1], 5),
        ([1, 2, 3, 0], 3),
        ([], 0),
    ],
)
def test_patience_counts_from_first_best_iteration(errors, kept):
    assert truncate_at_early_stop(errors, patience=2) == errors[:kept]


def test_selection_picks_first_on_ties_and_skips_missing_metrics():
    metrics = [
        SplitMetrics(),
        SplitMetrics(5, 2.0, -0.1),
        SplitMetrics(5, 1.0, -0.1),
        SplitMetrics(5, 1.0, -0.3),
    ]
    assert (argmin_mae(metrics), argmax_spearman(metrics)) == (2, 1)


def test_max_depth_is_derived_from_max_leaves():
    assert [
        settings.max_depth
        for settings in (*DEFAULT_SETTINGS.tree_grid, DEFAULT_SETTINGS.trees)
    ] == [5, 6, 5, 6]


def test_default_settings_match_study():
    assert (
        astuple(DEFAULT_SETTINGS.trees) == (500, 0.05, 64, 0.8, 0.8, 20, 42)
        and DEFAULT_SETTINGS.patience == 50
    )
    assert astuple(DEFAULT_SETTINGS.final_trees) == (200, 0.05, 50, 0.8, 0.8, 20, 42)
    assert [astuple(entry)[:5] for entry in DEFAULT_SETTINGS.tree_grid] == [
        (100, 0.1, 31, 1, 1),
        (200, 0.05, 50, 1, 1),
        (150, 0.2, 20, 1, 1),
    ]
    assert astuple(DEFAULT_SETTINGS.network)[:6] == (0.001, 1, 10, 1024, 0.2, 128)
    assert DEFAULT_SETTINGS.ridge_penalty == 1
    assert DEFAULT_SETTINGS.network_grid == tuple(
        replace(DEFAULT_SETTINGS.network, learning_rate=rate, reg_weight=weight)
        for rate, weight in [(0.001, 1), (0.001, 2), (0.0005, 1), (0.0005, 2)]
    )


def test_training_stops_on_plateau_and_loss_curve_is_prefix_of_longer_fit(
    spark, monkeypatch
):
    df = spark.range(400).selectExpr(
        "id AS player_id", "1 AS season_id", "id % 20 AS age"
    )
    train, val = (
        TreeRows.of(
            df.selectExpr("*", f"{target} AS {TARGET_COLUMN}"),
            Encoding(("age",)),
            weighted=False,
        )
        for target in ("1D + age", "10.5D")
    )
    settings = TreeSettings(max_leaves=2)
    requested_tree_counts = []

    def fit_trees_spy(train_data, fit_settings):
        requested_tree_counts.append(fit_settings.max_trees)
        return fit_trees(train_data, fit_settings)

    monkeypatch.setattr("sidelined.models.trees.fit_trees", fit_trees_spy)
    model, curve = fit_until_no_gain(train, val, settings, patience=5)
    assert (
        settings.max_trees,
        requested_tree_counts,
        model.tree_count,
        len(curve),
    ) == (500, [7], 1, 6)
    longer_curve = fit_trees(
        train, replace(settings, max_trees=9)
    ).ensemble.evaluateEachIteration(val.rows, "absolute")
    assert longer_curve[:6] == pytest.approx(curve, abs=1e-12)


@pytest.mark.parametrize(
    ("row_count", "shards"), [(50, 5), (120, 12), (2_000, 12), (7_680, 12), (7_681, 24)]
)
def test_large_table_fills_partitions_before_partition_count_increases(
    spark, row_count, shards
):
    df = spark.range(row_count).selectExpr(
        "id AS player_id", "1 AS season_id", "1 AS age", f"1D * id AS {TARGET_COLUMN}"
    )
    partitioned_df = TreeRows.of(df, Encoding(("age",)), shard_rows=10).rows
    assert partitioned_df.rdd.getNumPartitions() == shards
    assert to_sorted_tuples(partitioned_df.select("label")) == [
        (label,) for label in range(row_count)
    ]


def test_boosting_step_adds_residual_scaled_by_learning_rate(spark):
    df = spark.range(400).selectExpr(
        "id AS player_id", "1 AS season_id", "id % 2 AS age", "id DIV 200 AS goals"
    )
    df = df.selectExpr("*", f"1D + 4 * age + 2 * goals AS {TARGET_COLUMN}")
    stump_settings = TreeSettings(
        max_trees=2, max_leaves=2, learning_rate=0.25, row_fraction=1, column_fraction=1
    )
    predictions = fit_trees(
        TreeRows.of(df, Encoding(("age", "goals"))), stump_settings
    ).predict(df)
    assert to_sorted_tuples(predictions.selectExpr("predicted_log").distinct()) == [
        (1.75,),
        (2.25,),
        (5.75,),
        (6.25,),
    ]


def test_injured_rows_have_five_times_the_sample_weight(spark):
    df = spark.range(100).selectExpr(
        "id AS player_id",
        "1 AS season_id",
        "1 AS age",
        f"id % 2 * 6D AS {TARGET_COLUMN}",
    )
    model = fit_trees(
        TreeRows.of(df, Encoding(("age",))), TreeSettings(max_trees=1, row_fraction=1)
    )
    assert model.predict(df).first().predicted_log == 5


def test_holdout_rank_correlation_is_comparable_to_ridge(spark, learning_dir, labelled):
    for job, split in [(training.boosted_trees, "val"), (training.refit_trees, "test")]:
        predictions = plain.to_sorted_pandas(
            job(spark, learning_dir, settings=SETTINGS)
        )
        assert (
            predictions.actual_days.tolist()
            == labelled[labelled.split == split].next_season_days.tolist()
        )
        assert predictions.predicted_days.to_numpy() == pytest.approx(
            np.expm1(predictions.predicted_log.to_numpy())
        )
        assert (
            plain.scores(predictions.actual_days, predictions.predicted_days)[2]
            > 0.8 * compute_ridge_scores(labelled, split)[2]
        )


def test_early_stopping_saves_model_at_best_iteration(spark, data_dir, panel, tmp_path):
    high_lr_settings = TreeSettings(
        max_trees=10, max_leaves=8, learning_rate=2.0, min_leaf_rows=1
    )
    settings = ModelSettings(trees=high_lr_settings, patience=2)
    curve = to_sorted_tuples(
        training.early_stopping(spark, data_dir, str(tmp_path), settings=settings)
    )
    [(best_iteration, val_count, best_error, _)] = [row for row in curve if row[3]]

    assert [row[0] for row in curve] == list(range(1, best_iteration + 3)) and len(
        curve
    ) < 10
    assert best_error == min(row[2] for row in curve)
    saved_model = TreeModel.load(spark, f"{tmp_path}/trees")
    predictions = plain.to_sorted_pandas(saved_model.predict(panel.split("val")))
    assert (saved_model.tree_count, len(predictions)) == (best_iteration, val_count)
    assert (
        predictions.predicted_log - predictions[TARGET_COLUMN]
    ).abs().mean() == pytest.approx(best_error)


def test_grid_search_saves_model_with_lowest_mae(spark, data_dir, panel, tmp_path):
    report = training.tune_trees(
        spark, data_dir, str(tmp_path), settings=SETTINGS
    ).collect()
    [best_candidate] = [row for row in report if row.is_best]
    predictions = plain.to_sorted_pandas(
        TreeModel.load(spark, f"{tmp_path}/trees").predict(panel.split("val"))
    )

    assert best_candidate.mae_days == min(row.mae_days for row in report)
    assert all(1 <= row.trees_kept <= row.max_trees for row in report)
    assert best_candidate[5:9] == pytest.approx(
        plain.scores(predictions.next_season_days, predictions.predicted_days)
    )


def test_model_selection_evaluates_all_families_on_validation_split(
    spark, learning_dir, labelled
):
    report = {
        row.model: row
        for row in training.model_selection(
            spark, learning_dir, settings=SETTINGS
        ).collect()
    }
    baseline = compute_ridge_scores(labelled, "val")

    assert report["ridge"][1:5] == pytest.approx(baseline)
    assert all(
        row.n == baseline[0] and row.spearman > 0.8 * baseline[2]
        for row in report.values()
    )
    best_model_name = min(report, key=lambda name: report[name].mae_days)
    assert {name: row.selected for name, row in report.items()} == {
        name: name == best_model_name for name in ("network", "ridge", "trees")
    }


def test_final_comparison_refits_models_and_evaluates_on_test_split(
    spark, learning_dir, labelled
):
    report = to_sorted_tuples(
        training.final_comparison(spark, learning_dir, settings=SETTINGS)
    )
    test_count, _, baseline_spearman, _ = compute_ridge_scores(labelled, "test")

    split_sizes = (len(labelled) - test_count, test_count)
    assert [row[:3] for row in report] == [
        ("network", *split_sizes),
        ("trees", *split_sizes),
    ]
    assert all(row[4] > 0.8 * baseline_spearman for row in report)
